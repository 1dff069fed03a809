"""SimHash near-duplicates: fingerprints of word shingles, linked at a small bit distance.

Candidate pairs come from a range join on segment bit counts. A fingerprint is cut
into 32 segments of two bits, and the number of set bits of each segment (0, 1 or 2)
makes a point with 32 coordinates. The Manhattan distance of two points is never
more than the bit distance of their fingerprints, so points further apart than the
limit need no check, and the fingerprints of the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrank.llm.chunks import text_chunks, texts_of
from custrank.llm.components import connected_components
from custrank.llm.sizes import broadcast_below
from custrank.session import materialize

SEED = 42
BITS = 64
MAX_DISTANCE = 3
SHINGLE_WORDS = 3
HASHES_AT_ONCE = 1 << 14


def shingle_hashes(text: str, words: int) -> Iterator[int]:
    """XXH64 of every run of ``words`` space-joined words; of all words if there are fewer; of none without words.

    Letters A-Z are lower-cased and words end at ASCII white space.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return iter(())
    joined = b" ".join(tokens)
    ends = np.cumsum([len(token) + 1 for token in tokens])
    last = ends[min(words, len(tokens)) - 1 :]
    first = np.concatenate([[0], ends])[: len(last)]
    return (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), (last - 1).tolist()))


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingle hashes; 0 for a text without words."""
    hashes, votes, total = shingle_hashes(text, words), np.zeros(BITS, np.int64), 0
    while part := list(islice(hashes, HASHES_AT_ONCE)):
        octets = np.array(part, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``simhash`` (the fingerprint as a signed long) of every row's
    whole text; null counts as empty."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            found = np.array([fingerprint(text, shingle_words) for text in texts_of(chunk, "text")], np.uint64)
            columns = [chunk.column("doc_id"), chunk.column("text_key"), pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "simhash"])

    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(hash_texts, "doc_id long, text_key long, simhash long")


LOW_BITS = 0x5555555555555555


def segment_points(simhash: Column) -> Column:
    """The point of a fingerprint as 64 bits: per segment 00, 01 or 11 for none, one or two set bits.

    In this form the Manhattan distance of two points is the number of bits in which they differ.
    """
    shifted = F.shiftrightunsigned(simhash, 1)
    one_or_more = simhash.bitwiseOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    two = simhash.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return one_or_more.bitwiseOR(F.shiftleft(two, 1))


def _cell(point: Column, half: Column) -> Column:
    """Grid cell of a point: the coordinates of one half of its segments, with the half's number on top."""
    return F.when(half == 0, point.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(
        F.shiftrightunsigned(point, 32).bitwiseOR(F.lit(1 << 32))
    )


def linked_fingerprints(distinct: DataFrame, *, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``node``, ``other`` of different fingerprints that differ in at most ``max_distance`` bits.

    ``distinct`` has one row per fingerprint in ``simhash``. If two points are at most
    three apart, then in one half of the coordinates they are at most one apart. So each
    fingerprint looks, for both halves, into its own cell and into those where one
    coordinate is smaller by one; the other directions are covered by its partners.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the grid finds pairs at a distance of 0 to 3 bits")
    points = distinct.select("simhash", segment_points(F.col("simhash")).alias("point"))
    halves = F.explode(F.array(F.lit(0), F.lit(1))).alias("half")
    cells = points.select("simhash", "point", halves).withColumn("cell", _cell(F.col("point"), F.col("half")))
    # The upper set bit of each segment's two can be cleared to lower that coordinate by one.
    clearable = F.col("point").bitwiseAND(F.bitwise_not(F.shiftrightunsigned("point", 1).bitwiseAND(F.lit(LOW_BITS))))
    lower = (
        points.withColumn("clearable", clearable)
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
        .where("getbit(clearable, bit) = 1")
        .withColumn("cell", _cell(F.expr("point ^ shiftleft(1L, bit)"), F.expr("bit div 32")))
    )
    seekers = cells.select("cell", "simhash", "point", F.lit(True).alias("same")).unionByName(
        lower.select("cell", "simhash", "point", F.lit(False).alias("same"))
    )
    near = "bit_count(a.point ^ b.point) <= {0} AND bit_count(a.simhash ^ b.simhash) <= {0}".format(max_distance)
    return (
        seekers.alias("a")
        .join(cells.alias("b"), F.expr(f"a.cell = b.cell AND (NOT a.same OR a.simhash < b.simhash) AND {near}"))
        .select(F.col("a.simhash").alias("node"), F.col("b.simhash").alias("other"))
    )


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``text_key``, ``simhash``, ``component_id`` (the smallest doc_id reachable over links) and
    ``is_first`` (whether the row is the one with that id; equal rows all are) of every row.

    Rows with equal fingerprints, copies above all, are one node in the search and are never
    paired with each other. Texts without words, null ones included, share the fingerprint 0
    and so one group. Repeated rows give repeated results. A row without doc_id links others
    like any row; ``component_id`` is null only where no row of the group has an id.
    """
    hashed = materialize(fingerprints(documents, shingle_words=shingle_words), "simhash")
    own = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_key")
    first = materialize(hashed.groupBy("simhash").agg(F.min(own).alias("own_first")), "simhash-first")
    linked = connected_components(linked_fingerprints(first, max_distance=max_distance))
    of_linked = first.join(linked.withColumnRenamed("node", "simhash"), "simhash")
    joined = of_linked.join(
        of_linked.groupBy("component").agg(F.min("own_first").alias("first")), "component"
    ).select("simhash", "first")
    groups = materialize(
        first.join(joined, "simhash", "left").select("simhash", F.coalesce("first", "own_first").alias("first")),
        "simhash-groups",
    )
    return hashed.join(groups, "simhash").select(
        "doc_id", "text_key", "simhash", F.col("first.doc_id").alias("component_id"), (own == F.col("first")).alias("is_first")
    )


def keep_one_of_each_group(
    documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row, with all its columns, of each near-duplicate group: that with the smallest doc_id.

    Rows are told apart by doc_id and text, so a text that is alone in its group stays even if another row has its
    doc_id. Of rows equal in both, one stays. A row without doc_id stays only if its group has no other.
    """
    groups = near_duplicate_groups(documents, shingle_words=shingle_words, max_distance=max_distance)
    groups = materialize(groups.select("doc_id", "text_key", "is_first"), "near-duplicates")
    keys = ["doc_id", "text_key"]
    later = materialize(groups.where(~F.col("is_first")).select(*keys).distinct(), "later-duplicates")
    repeated = groups.where("is_first").groupBy(*keys).count().where("count > 1").select(*keys)
    repeated = materialize(repeated, "repeated-rows")

    def matching(rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        same = rows["doc_id"].eqNullSafe(table["doc_id"]) & (F.xxhash64(rows["text"]) == table["text_key"])
        return rows.join(broadcast_below(table), same, how)

    kept = matching(documents, later, "left_anti")
    if repeated.isEmpty():
        return kept
    # Only the rows that are there several times are compared, so they are written apart first.
    several = materialize(matching(kept, repeated, "left_semi"), "several-rows").dropDuplicates(["doc_id", "text"])
    return matching(kept, repeated, "left_anti").unionByName(several)
