"""Substring dedup by sliding sentence spans.

Every run of several consecutive sentences is hashed, equal runs are found over the
whole collection, and the sentences of every run but the first of its kind are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.llm.chunks import text_chunks, texts_of
from custrank.session import materialize

SPAN_SENTENCES = 2
SPAN_WORDS = 20
LONG_SENTENCE = 20
# A sentence with the white space after it: up to an end mark before white space, or to the end of the line.
SENTENCE = re.compile(r"[^\n]*?(?:[.!?]+(?=\s)|(?=\n)|\Z)\s*")
CLAUSE = re.compile(r".*?(?:[,;:](?=\s)|\Z)\s*", re.DOTALL)
WORDS_TO_CUT = 10
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters.
LETTERS = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED = re.compile(f"[{LETTERS}]")
WORD = re.compile(rf"\s*(?:[{LETTERS}]|[^\s{LETTERS}]+)\s*")
SPACED_WORD = re.compile(r"\s*\S+\s*")


def unspaced(text: str) -> bool:
    return not text.isascii() and UNSPACED.search(text) is not None


def words_of(text: str) -> list[str]:
    """The words with the white space around them; in scripts without spaces between words each letter is one."""
    return WORD.findall(text) if unspaced(text) else SPACED_WORD.findall(text)


def cut_at_words(part: str) -> list[str]:
    """A part of ``LONG_SENTENCE`` words or more, cut after the word with the smallest hash of every ``WORDS_TO_CUT`` in a row.

    So equal passages are cut alike, but for their edges, whatever stands around them.
    """
    if not unspaced(part) and len(part.split()) < LONG_SENTENCE or len(words := words_of(part)) < LONG_SENTENCE:
        return [part]
    hashes = np.array([xxhash.xxh32_intdigest(word.strip().lower().encode("utf-8", "surrogatepass")) for word in words[:-1]])
    smallest = sliding_window_view(hashes, WORDS_TO_CUT).argmin(axis=1)
    ends = np.unique(smallest + np.arange(len(smallest))) + 1
    return ["".join(words[a:b]) for a, b in pairwise([0, *ends.tolist(), len(words)])]


def sentences_of(text: str) -> list[str]:
    """The text cut into sentences that join to the text again; long ones are cut at clauses, and long clauses at words."""
    parts = []
    for sentence in SENTENCE.findall(text):
        if len(sentence) > 2 * LONG_SENTENCE and sentence.count(" ") >= LONG_SENTENCE:
            parts += [part for clause in CLAUSE.findall(sentence) if clause for part in cut_at_words(clause)]
        elif sentence:
            parts += cut_at_words(sentence)
    return parts


def spans_of(text: str, least_sentences: int, least_words: int) -> Iterator[tuple[int, int, int]]:
    """(hash, first sentence, sentence after the last) of the shortest long enough runs from and up to each sentence.

    White space and letter case don't matter. A text that is long enough is covered by its runs from start to end.
    """
    if unspaced(text):
        words = [[word.strip() for word in words_of(sentence.lower())] for sentence in sentences_of(text)]
    else:
        words = [sentence.lower().split() for sentence in sentences_of(text)]
    before = np.cumsum([0, *map(len, words)])
    flat = [word for own in words for word in own]
    places = np.arange(len(words))
    ends = np.maximum(np.searchsorted(before, before[:-1] + least_words), places + least_sentences)
    starts = np.minimum(np.searchsorted(before, before[1:] - least_words, "right") - 1, places + 1 - least_sentences)
    runs = {(start, end) for start, end in enumerate(ends.tolist()) if end <= len(words)}
    runs |= {(start, end) for end, start in enumerate(starts.tolist(), 1) if start >= 0}
    for start, end in sorted(runs):
        run = " ".join(flat[before[start] : before[end]])
        yield xxhash.xxh64_intdigest(run.encode("utf-8", "surrogatepass")) - (1 << 63), start, end


def repeated_spans(
    documents: DataFrame, *, least_sentences: int = SPAN_SENTENCES, least_words: int = SPAN_WORDS
) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans``, the sentence ranges that repeat earlier text, for documents that have any.

    A run is earlier if its doc_id is smaller (none counts as smallest), or its text's hash or its place
    within one document. Rows equal in doc_id and text count as one document.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            rows, runs = [], []
            for row, text in enumerate(texts_of(chunk, "text")):
                own = list(spans_of(text, least_sentences, least_words))
                rows += [row] * len(own)
                runs += own
            runs = np.array(runs, np.int64).reshape(-1, 3)
            taken = chunk.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64()))
            columns = [*taken.columns, *(pa.array(np.ascontiguousarray(x)) for x in runs.T)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "run", "start", "stop"])

    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    schema = "doc_id long, text_key long, run long, start long, stop long"
    spans = materialize(keyed.mapInArrow(hash_spans, schema), "spans")
    place = F.struct("doc_id", "text_key", "start")
    firsts = spans.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = materialize(firsts.where("first <> last").select("run", "first"), "repeated-runs")
    later = spans.join(firsts, "run").where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def remove_repeated_spans(
    documents: DataFrame, *, least_sentences: int = SPAN_SENTENCES, least_words: int = SPAN_WORDS
) -> DataFrame:
    """Documents with repeated text: ``doc_id``, ``text`` without it, ``removed_text``, ``n_sentences``, ``n_removed``.

    Documents without repeated runs, such as null, empty or short ones, are not returned. A
    full copy of an earlier document of ``least_words`` words or more loses all its text.
    """
    found = repeated_spans(documents, least_sentences=least_sentences, least_words=least_words)
    found = materialize(found.toDF("found_id", "found_key", "spans"), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            kept, removed, counts = [], [], []
            for text, spans in zip(texts_of(chunk, "text"), chunk.column("spans").to_pylist()):
                sentences = np.array([*sentences_of(text), ""], object)[:-1]
                covered = np.zeros(len(sentences), bool)
                for span in spans:
                    covered[span["start"] : span["stop"]] = True
                kept.append("".join(sentences[~covered]))
                removed.append("".join(sentences[covered]))
                counts.append((len(sentences), int(covered.sum())))
            columns = [chunk.column("doc_id"), pa.array(kept), pa.array(removed), *(pa.array(x) for x in zip(*counts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "removed_text", "n_sentences", "n_removed"])

    keyed = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    same = keyed["doc_id"].eqNullSafe(F.col("found_id")) & (keyed["text_key"] == F.col("found_key"))
    joined = keyed.join(found, same).select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, text string, removed_text string, n_sentences long, n_removed long")
