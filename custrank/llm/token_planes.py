"""Token-ID files in compressed planes.

Texts are encoded in ascending doc_id order into one long sequence of token ids. Runs
of whole documents form chunks. Within a chunk the ids are cut into blocks of fixed
size; each block is transposed into planes (all first bytes, all second bytes, ... or
all first bits, ...), because the upper planes of ids are nearly constant, and every
plane is compressed on its own with Zstandard.

A folder written here holds two Parquet tables:

* ``chunks``: the planes, with the doc_ids and id counts of the chunk's documents;
* ``index``: where each chunk starts in the whole sequence, its size and its first and
  last doc_id, so that a reader opens only the chunks that hold the ids it wants.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custrank.llm.chunks import text_chunks, texts_of

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
PLANES = {"byte": 4, "bit": 32}
ZSTD_LEVEL = 1
CACHED_BYTES = 192 << 20
# How byte-level vocabularies write a space.
SPACE_MARK = "\u0120"
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
RARE_SPACE = re.compile(r"[^\S \n]")
CHUNK_SCHEMA = (
    "segment int, before long, n_ids long, doc_ids array<long>, doc_sizes array<long>, plane_kind string, planes array<binary>"
)


def split_words(text: str) -> list[str]:
    """The text cut at every single space between words."""
    if "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " " or RARE_SPACE.search(text):
        return BETWEEN_WORDS.split(text)
    return text.split(" ")


class Encoder:
    """Encodes texts into 32-bit little-endian ids, looking up words that it has met before.

    Byte-level tokenizers never join a space to the word before it, so a text can be
    cut before every single space between words and the parts encoded alone. Texts of
    other tokenizers are encoded whole.
    """

    def __init__(self, source: str, end_id: int, cached_bytes: int = CACHED_BYTES) -> None:
        self.tokenizer = Tokenizer.from_str(source)
        self.end = np.array([end_id], "<u4").tobytes()
        self.cached_bytes = cached_bytes
        self.known: dict[str, bytes] = {}
        self.held = 0
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[k for token, k in vocabulary.items() if token.startswith(SPACE_MARK)]] = True
        spec = json.loads(source)
        before = spec.get("pre_tokenizer") or {}
        self.by_word = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not spec.get("normalizer")
            and not any(x["lstrip"] or x["rstrip"] or " " in x["content"] for x in spec.get("added_tokens", []))
        )

    def plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, with the end id."""
        if not self.by_word:
            return [ids + self.end for ids in self.plain(texts)]
        parts = [split_words(text) for text in texts]
        if self.held > self.cached_bytes:
            self.known, self.held = {}, 0
        self.learn(set(chain.from_iterable(parts)).difference(self.known))
        ids_of = self.known.__getitem__
        first = self.plain([words[0] for words in parts])
        return [b"".join([start, *map(ids_of, islice(words, 1, None)), self.end]) for start, words in zip(first, parts)]

    def learn(self, words: set[str]) -> None:
        """Encode words with a space before each, nearly all of them in one text that is cut at the spaces again."""
        unusual = [word for word in words if not word or " " in word]
        self.known.update(zip(unusual, self.plain([" " + word for word in unusual])))
        usual = list(words.difference(unusual))
        ids = np.frombuffer(self.plain(["".join([" " + word for word in usual])])[0], "<u4")
        bounds = (4 * np.flatnonzero(np.append(self.starts_word[ids], True))).tolist()
        octets = ids.tobytes()
        self.known.update(zip(usual, [octets[a:b] for a, b in pairwise(bounds)], strict=True))
        self.held += 100 * len(words) + 5 * sum(map(len, words))


@lru_cache(maxsize=1)
def encoder(source: str, end_id: int, cached_bytes: int) -> Encoder:
    return Encoder(source, end_id, cached_bytes)


def to_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The compressed planes of every block of ``ids``, block after block."""
    squeeze = zstandard.ZstdCompressor(level=ZSTD_LEVEL).compress
    planes = []
    for start in range(0, len(ids), BLOCK_IDS):
        octets = ids[start : start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        if kind == "bit":
            octets = np.packbits(np.unpackbits(octets, axis=1, bitorder="little"), axis=0, bitorder="little")
        planes += [squeeze(np.ascontiguousarray(plane)) for plane in octets.T]
    return planes


def from_planes(planes: list[bytes], n_ids: int, kind: str) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    expand, count, blocks = zstandard.ZstdDecompressor().decompress, PLANES[kind], []
    for k, start in enumerate(range(0, n_ids, BLOCK_IDS)):
        own = np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes[k * count : (k + 1) * count]], axis=1)
        if kind == "bit":
            bits = np.unpackbits(own, axis=0, count=min(BLOCK_IDS, n_ids - start), bitorder="little")
            own = np.packbits(bits, axis=1, bitorder="little")
        blocks.append(np.ascontiguousarray(own).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    *,
    planes: str = "byte",
    cached_bytes: int = CACHED_BYTES,
) -> None:
    """Encode every whole text with the tokenizer file ``tokenizer`` and write ``chunks`` and ``index`` under ``folder``.

    A null text counts as empty and, like any document, gets its end id. Documents without
    doc_id come first; rows of equal doc_id follow each other in an order set by their
    texts. An empty table gives empty files. A task holds one chunk at a time, which
    is longer than ``CHUNK_IDS`` only if a single document is. Python workers keep about
    ``cached_bytes`` of encoded words, also after the job; fewer cost time, not results.
    """
    source = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, segment, before = encoder(source.value, end_id, cached_bytes), TaskContext.get().partitionId(), 0
        doc_ids, encoded, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            row = [segment, before, len(ids), doc_ids, [len(x) // 4 for x in encoded], planes, to_planes(ids, planes)]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string(), pa.list_(pa.binary())]
            names = ["segment", "before", "n_ids", "doc_ids", "doc_sizes", "plane_kind", "planes"]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        for part in text_chunks(batches, "text"):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), own.encode(texts_of(part, "text"))):
                if encoded and held + len(ids) // 4 > CHUNK_IDS:
                    yield chunk()
                    doc_ids, encoded, before, held = [], [], before + held, 0
                doc_ids.append(doc_id)
                encoded.append(ids)
                held += len(ids) // 4
        if encoded:
            yield chunk()

    order = ["doc_id", "_text_key"]
    ordered = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_text_key"))
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    ordered.mapInArrow(encode, CHUNK_SCHEMA).write.option("compression", "uncompressed").parquet(f"{folder}/chunks")

    spark = documents.sparkSession
    chunks = spark.read.parquet(f"{folder}/chunks")
    # One row for each task that wrote.
    sizes = sorted(chunks.groupBy("segment").agg(F.sum("n_ids").alias("n_ids")).collect())
    starts = accumulate((row.n_ids for row in sizes), initial=0)
    first = spark.createDataFrame([(row.segment, start) for row, start in zip(sizes, starts)], "segment int, first long")
    chunks.join(F.broadcast(first), "segment").select(
        "segment",
        "before",
        (F.col("first") + F.col("before")).alias("start"),
        "n_ids",
        F.size("doc_ids").alias("n_documents"),
        F.get("doc_ids", F.lit(0)).alias("first_doc_id"),
        F.try_element_at("doc_ids", F.lit(-1)).alias("last_doc_id"),
    ).write.parquet(f"{folder}/index")


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The chunks with ``start``, the number of ids before each one in the whole sequence."""
    index = spark.read.parquet(f"{folder}/index")
    # As many rows as tasks wrote chunks.
    first = index.where("before = 0").select("segment", F.col("start").alias("first"))
    chunks = spark.read.parquet(f"{folder}/chunks").join(F.broadcast(first), "segment")
    return chunks.withColumn("start", F.col("first") + F.col("before")).drop("first", "segment", "before")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = from_planes(row["planes"], row["n_ids"], row["plane_kind"]).tobytes()
                ends = np.cumsum([0, *row["doc_sizes"]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends[:-1]),
                        pa.array(row["doc_sizes"], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return read_chunks(spark, folder).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
