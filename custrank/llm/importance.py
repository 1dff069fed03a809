"""Quality filter by importance resampling.

Two generative models, one of chosen good texts and one of the raw collection, give
the probability of hashed words and word pairs. The log-ratio of a document under
the two is its importance weight. Adding Gumbel noise to the log-weights and taking the
highest sums samples without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.llm.chunks import text_chunks, texts_of
from custrank.llm.hashed_words import MIXER, hashed_words
from custrank.operators.rank import ordered_positions
from custrank.session import materialize

BUCKET_BITS = 14
SMOOTHING = 1.0
TYPICAL_GRAMS = 200
KEPT_SHARE = 0.8


def hashed_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and word pairs in reading order, and the number of them up to the end of each text."""
    words, until = hashed_words(texts)
    pairs = np.roll(words, 1) * np.uint64(3) + words
    grams = (np.column_stack([words, pairs]).ravel() * MIXER) >> np.uint64(64 - BUCKET_BITS)
    inner = np.ones(len(grams), bool)
    starts = np.concatenate([[0], until[:-1]])
    inner[2 * starts[starts < until] + 1] = False  # the first word of a text has no pair
    return grams[inner].astype(np.int64), 2 * until - np.cumsum(starts < until)


def count_grams(documents: DataFrame) -> np.ndarray:
    """Sums over all rows, one for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for chunk in text_chunks(batches, "text"):
            counts += np.bincount(hashed_grams(texts_of(chunk, "text"))[0], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "grams"])

    sums = documents.select("text").mapInArrow(count, "bucket long, grams long").groupBy("bucket").agg(F.sum("grams").alias("grams"))
    rows, counts = sums.toPandas(), np.zeros(1 << BUCKET_BITS)
    counts[rows["bucket"].to_numpy(int)] = rows["grams"]
    return counts


def importance_weights(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``log_weight`` of every row.

    ``target`` has the texts to resemble; the raw model covers all ``documents``. The weight is
    that of ``TYPICAL_GRAMS`` grams with the document's mean log-ratio, so that length alone makes no
    document more or less likely. A text without words has the lowest weight.
    """
    wanted, raw = (count_grams(x) + SMOOTHING for x in (target, documents))
    ratio = documents.sparkSession.sparkContext.broadcast(np.log(wanted / wanted.sum()) - np.log(raw / raw.sum()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            grams, until = hashed_grams(texts_of(chunk, "text"))
            sums = np.diff(np.concatenate([[0.0], np.cumsum(ratio.value[grams])])[np.concatenate([[0], until])])
            sizes = np.diff(until, prepend=0)
            means = np.divide(sums, sizes, out=np.full(len(sums), ratio.value.min()), where=sizes > 0)
            columns = [chunk.column("doc_id"), chunk.column("text_key"), pa.array(means * TYPICAL_GRAMS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "log_weight"])

    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(weigh, "doc_id long, text_key long, log_weight double")


def resample(documents: DataFrame, target: DataFrame, *, kept_share: float = KEPT_SHARE, seed: int = 42) -> DataFrame:
    """The sampled rows: ``doc_id``, ``log_weight``, ``noisy_weight`` (with Gumbel noise) and ``rank`` (from 1).

    The noise follows from doc_id, text and seed, so a run can be repeated; repeated rows have equal
    noise and adjacent ranks. The number of rows is ``kept_share`` of all, rounded up.
    An empty table gives an empty sample.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.lit(1 << 50)) + 0.5) / F.lit(float(1 << 50))
    # Written first, because ranking passes over the weights more than once.
    weights = materialize(importance_weights(documents, target), "importance-weights")
    noisy = weights.withColumn("noisy_weight", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked = ordered_positions(noisy, [F.desc("noisy_weight"), F.asc("doc_id"), F.asc("text_key")], out="rank")
    taken = int(np.ceil(kept_share * ranked.count()))
    return ranked.where(F.col("rank") <= taken).select("doc_id", "log_weight", "noisy_weight", "rank")
