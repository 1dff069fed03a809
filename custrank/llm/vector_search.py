"""Exact nearest vectors by inner product on a bit-sliced index.

The index stores vectors of whole numbers by columns of bits: for each attribute and
each bit of its value there is a bitmap with one bit per vector. A query multiplies
and adds attributes for all vectors of a block at once, with AND, OR and XOR on these
bitmaps, and gets the scores as bitmaps again. The best rows are then selected from
the most significant score bitmap downward; rows that still tie with the last place
when the bitmaps end have equal scores and are resolved by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custrank.session import materialize

SCALE = 256
BLOCK_VECTORS = 1 << 14
QUERY_VECTORS = 1 << 8
# Quantised components and scores beyond these limits count as the limit.
LARGEST_COMPONENT = 1 << 59
LARGEST_SCORE = (1 << 63) - 1


def quantised(vectors: DataFrame, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector``, every component x as floor(256 x).

    Left out are rows without vec_id and vectors that are null or empty, or that hold a component
    which is null or not finite.
    """
    components = F.col(vector_column).cast("array<double>")
    usable = F.forall(components, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    limit = F.lit(float(LARGEST_COMPONENT))
    whole = F.transform(components, lambda x: F.floor(F.greatest(F.least(x * SCALE, limit), -limit)))
    return vectors.where(usable & (F.size(components) > 0) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), whole.alias("vector")
    )


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of up to ``rows`` vectors of one length: ``length``, ``ids`` and ``numbers`` as 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def row(length: int, ids: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
            order = np.argsort(ids, kind="stable")
            columns = [[length], [ids[order].astype("<i8").tobytes()], [numbers[order].astype("<i8").tobytes()]]
            return pa.RecordBatch.from_pydict(dict(zip(("length", "ids", "numbers"), columns)))

        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                numbers = own.column("vector").flatten().to_numpy().reshape(-1, length)
                parts = waiting.pop(length, []) + [(own.column("vec_id").to_numpy(), numbers)]
                ids, numbers = (np.concatenate(x) for x in zip(*parts))
                while len(ids) >= rows:
                    yield row(length, ids[:rows], numbers[:rows])
                    ids, numbers = ids[rows:], numbers[rows:]
                waiting[length] = [(ids, numbers)]
        for length, [(ids, numbers)] in waiting.items():
            if len(ids):
                yield row(length, ids, numbers)

    return vectors.mapInArrow(pack, "length long, ids binary, numbers binary")


def bitmaps(flags: np.ndarray) -> np.ndarray:
    """Flags along the last axis as 64-bit words; the words past the end are filled with zeros."""
    octets = np.packbits(flags, axis=-1, bitorder="little")
    padded = np.pad(octets, [(0, 0)] * (flags.ndim - 1) + [(0, -octets.shape[-1] % 8)])
    return np.ascontiguousarray(padded).view("<u8")


def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed vectors as bitmaps: for every attribute, one per bit of its height above the block's lowest value."""
    for batch in batches:
        for length, ids, numbers in zip(*(column.to_pylist() for column in batch.columns)):
            numbers = np.frombuffer(numbers, "<i8").reshape(-1, length)
            heights = (numbers - numbers.min()).T
            width = max(1, int(heights.max()).bit_length())
            slices = np.stack([bitmaps((heights >> bit & 1).astype(bool)) for bit in range(width)], axis=1)
            yield pa.RecordBatch.from_pydict(
                {"length": [length], "ids": [ids], "lowest": [int(numbers.min())], "width": [width], "slices": [slices.tobytes()]}
            )


class SlicedBlock:
    """One row of the index."""

    def __init__(self, length: int, ids: bytes, lowest: int, width: int, slices: bytes) -> None:
        self.ids, self.lowest, self.width = np.frombuffer(ids, "<i8"), lowest, width
        self.everyone = bitmaps(np.ones(len(self.ids), bool))
        own = np.frombuffer(slices, "<u8").reshape(length, width, -1)
        # The complement of a height stands for its negative, up to a constant.
        self.slices = np.stack([own, own ^ self.everyone])

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the inner products with ``query``, least significant first, and the constant to add."""
        size, negative = np.abs(query), (query < 0).astype(int)
        columns: dict[int, list[np.ndarray]] = {}
        for power in range(int(size.max()).bit_length()):
            chosen = np.flatnonzero(size >> power & 1)
            for bit in range(self.width if len(chosen) else 0):
                columns.setdefault(power + bit, []).append(self.slices[negative[chosen], chosen, bit])
        sums, place = [], 0
        while columns:
            addends = np.concatenate(columns.pop(place, [np.zeros((1, len(self.everyone)), "<u8")]))
            carried = columns.setdefault(place + 1, [])
            while len(addends) > 1:
                third = max(1, len(addends) // 3)
                a, b = addends[:third], addends[third : 2 * third]
                c, rest = addends[2 * third : 3 * third], addends[3 * third :]
                either = a ^ b
                carried.append(a & b | either & c if len(c) else a & b)
                addends = np.concatenate([either ^ c if len(c) else either, rest])
            sums.append(addends[0])
            if not carried:
                del columns[place + 1]
            place += 1
        constant = self.lowest * sum(query.tolist()) - ((1 << self.width) - 1) * sum(size[query < 0].tolist())
        return sums, constant

    def best(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` vectors with the highest scores, the query's own id left out."""
        sums, constant = self.scores(query)
        chosen, tied = np.zeros_like(self.everyone), bitmaps(self.ids != query_id)
        for bitmap in reversed(sums):
            upper = chosen | tied & bitmap
            found = int(np.bitwise_count(upper).sum())
            if found > count:
                tied = tied & bitmap
            else:
                chosen, tied = upper, tied & ~bitmap
        rows = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (chosen, tied)]
        # Ids ascend within a block, so the first of the tied rows have the smallest.
        rows = np.concatenate([rows[0], rows[1][: max(0, count - len(rows[0]))]])
        values = np.full(len(rows), constant, object)  # exact however large
        for power, bitmap in enumerate(sums):
            values += (bitmap[rows >> 6] >> (rows & 63).astype("<u8") & np.uint64(1)).astype(object) << power
        return self.ids[rows], values


def nearest_vectors(vectors: DataFrame, is_query: Column, *, count: int = 5, vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``count`` best rows for each query row.

    The rows where ``is_query`` holds are compared with all rows but those of their own vec_id and of
    vectors of another length. Equal scores are ranked by the smaller vec_id. Fewer rows than
    ``count`` are all returned. Blocks of vectors meet blocks of queries in separate tasks.
    """
    whole = quantised(vectors, vector_column)
    sliced = packed(whole, BLOCK_VECTORS).mapInArrow(slice_blocks, "length long, ids binary, lowest long, width long, slices binary")
    index = materialize(sliced, "vector-index")
    queries = materialize(packed(quantised(vectors.where(is_query), vector_column), QUERY_VECTORS), "vector-queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                *row, query_length, query_ids, query_numbers = (column[k].as_py() for column in batch.columns)
                if row[0] != query_length:
                    continue
                if last != row:
                    last, block = row, SlicedBlock(*row)
                found = []
                asked = np.frombuffer(query_numbers, "<i8").reshape(-1, query_length)
                for query_id, query in zip(np.frombuffer(query_ids, "<i8").tolist(), asked):
                    best, scores = block.best(query_id, query, count)
                    found.append((np.full(len(best), query_id), best, scores))
                types = (pa.int64(), pa.int64(), pa.decimal128(38, 0))
                columns = [pa.array(np.concatenate(x), t) for x, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    found = index.crossJoin(queries.toDF("query_length", "query_ids", "query_numbers")).mapInArrow(search, "query_id long, vec_id long, score decimal(38,0)")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)
    score = F.greatest(F.least("score", F.lit(LARGEST_SCORE)), F.lit(-LARGEST_SCORE)).cast("long")
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))
