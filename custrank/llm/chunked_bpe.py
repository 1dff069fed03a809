"""Byte-level BPE encoding and decoding, with long texts encoded in parallel parts.

A tokenizer first cuts a text into pre-tokens by a pattern and then encodes each on its own, so a
text may be encoded in parts if the parts meet where pre-tokens do. Where that is can't be
told from the middle of a text. Long texts are therefore cut into chunks that overlap, and the
pre-tokens of all chunks are found in parallel. In an overlap, the chunk that starts there may
cut differently at first; from the first boundary that it shares with the chunk before, both
cut alike, because a match depends only on what follows its start. There the parts are
stitched. Chunks that share no boundary in their overlap, such as those in a run of letters
without end, are encoded as one part.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from custrank.llm.chunks import text_chunks, texts_of

# Contractions, letters, digits and other signs with a space before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 1 << 9
DECODED_ROWS = 256
# A match may look at so many characters from its start on, or at one after its end.
LOOKAHEAD = 3


@lru_cache(maxsize=2)
def encoding(ranks: str, pattern: str) -> tiktoken.Encoding:
    """An encoding by the lines of a rank file: a token's bytes in base 64 and its id."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={})


@lru_cache(maxsize=2)
def raw_bytes(ranks: str) -> pa.BinaryArray:
    """The bytes of each token, by id."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in map(str.split, ranks.splitlines())}
    return pa.array([tokens.get(k) for k in range(max(tokens) + 1)], pa.binary())


def concatenated(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes of all tokens of each list, one after another."""
    found = tokens.take(ids.flatten())  # these lie one after another in memory already
    _, starts, octets = found.buffers()
    ends = np.cumsum([0, *ids.value_lengths().to_pylist()])
    cuts = np.frombuffer(starts, np.int32)[ends] if len(found) else np.zeros(len(ends), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), octets])


def boundaries(text: str, pattern: str) -> list[int]:
    """Where pre-tokens start and end."""
    # This library's classes of letters, digits and spaces are those of the encoder.
    return [0, *[end for _, (_, end) in pre_tokenizers.Split(Regex(pattern), "isolated").pre_tokenize_str(text)]]


def overlapping_chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``chunk`` (from 0) and ``part`` of each text: ``chunk`` characters and the ``overlap`` that follows them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            for doc_id, key, text in zip(*(column.to_pylist() for column in batch.columns)):
                for k, start in enumerate(range(0, len(text), chunk)):
                    row = [doc_id, key, k, text[start : start + chunk + overlap]]
                    columns = [pa.array([x], t) for x, t in zip(row, (pa.int64(), pa.string(), pa.int32(), pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "chunk", "part"])

    return texts.select("doc_id", "text_key", "text").mapInArrow(cut, "doc_id long, text_key string, chunk int, part string")


def stitched_parts(texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Each text (``doc_id``, ``text_key``) in parts that meet at pre-token boundaries: ``first_chunk``, ``part`` and
    ``copies``, the number of rows with that text."""

    def pre_tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "part"):
            texts = texts_of(batch, "part")
            found = [boundaries(part, pattern) for part in texts]
            heads = [[at for at in own if at <= overlap] for own in found]
            # Boundaries that text beyond the chunk's end could not move, as the next chunk counts them. None is taken
            # after white space, which would be cut differently if the text ended there.
            tails = [
                [at - chunk for at in own if chunk <= at <= own[-1] - LOOKAHEAD and not text[at - 1].isspace()]
                for text, own in zip(texts, found)
            ]
            columns = [*batch.columns, *[pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "head", "tail"])

    text = ["doc_id", "text_key"]
    chunks = overlapping_chunks(texts, chunk, overlap).groupBy(*text, "chunk")
    chunks = chunks.agg(F.first("part").alias("part"), F.count("*").alias("copies"))
    found = chunks.mapInArrow(
        pre_tokenise, "doc_id long, text_key string, chunk int, part string, copies long, head array<int>, tail array<int>"
    )
    in_order = Window.partitionBy(*text).orderBy("chunk")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    start = F.when(F.col("chunk") == 0, 0).otherwise(shared)
    found = found.withColumn("_start", start)
    # Past a missing boundary, nothing is known about the chunks that follow.
    known = F.count_if(F.col("_start").isNull()).over(in_order) == 0
    found = found.withColumn("_start", F.when(known, F.col("_start"))).drop("head", "tail")
    first = F.max(F.when(F.col("_start").isNotNull(), F.col("chunk"))).over(in_order)
    begin = F.coalesce("_start", F.lit(0))
    end = F.lit(chunk) + F.coalesce(F.lead("_start").over(in_order), F.lit(0))
    parts = found.select(*text, "copies", "chunk", first.alias("first_chunk"), F.substring("part", begin + 1, end - begin).alias("part"))
    # One chunk each, but for those that could not be parted.
    together = F.array_sort(F.collect_list(F.struct("chunk", "part")))
    whole = parts.groupBy(*text, "first_chunk").agg(F.first("copies").alias("copies"), together.alias("_parts"))
    return whole.select(*text, "first_chunk", "copies", F.array_join("_parts.part", "").alias("part"))


def encode_texts(
    documents: DataFrame,
    ranks_file: str,
    *,
    pattern: str = PATTERN,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: the token ids of its whole text, without special tokens.

    ``ranks_file`` is a file of token ranks. A null text counts as empty and has no ids. Repeated rows and rows without
    doc_id are encoded like others. The parts of a long text are encoded in separate tasks and joined again.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(Path(ranks_file).read_text(encoding="ascii"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(ranks.value, pattern)
        for batch in text_chunks(batches, "text"):
            ids = [own.encode_ordinary(text) for text in texts_of(batch, "text")]
            kept = [name for name in batch.schema.names if name != "text"]
            columns = [*[batch.column(name) for name in kept], pa.array(ids, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = texts.where(~is_long).mapInArrow(encode, "doc_id long, ids array<int>")
    parts = stitched_parts(texts.where(is_long).withColumn("text_key", F.sha2("text", 256)), pattern, chunk_chars, overlap_chars)
    encoded = parts.withColumnRenamed("part", "text").mapInArrow(
        encode, "doc_id long, text_key string, first_chunk int, copies long, ids array<int>"
    )
    joined = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("first_chunk", "ids"))), lambda x: x["ids"]))
    long = encoded.groupBy("doc_id", "text_key").agg(F.first("copies").alias("copies"), joined.alias("ids"))
    each_copy = long.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return short.unionByName(each_copy.select("doc_id", "ids"))


def decode_texts(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows of ``encoded`` (``doc_id``, ``ids``) with ``octets``, the bytes of all their tokens."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_file).read_text(encoding="ascii"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = raw_bytes(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                columns = [*part.columns, concatenated(part.column("ids"), tokens)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "octets"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, octets binary")
