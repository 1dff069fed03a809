"""Importance resampling towards a target distribution.

Texts are cut into words, and runs of consecutive words are counted in hashed buckets, once
over all documents and once over the texts whose distribution is wanted. A bucket's gain is
the log-ratio of its shares in the two. A document's weight is the sum of the gains of its
runs; with Gumbel noise added, the highest sums are a sample without replacement in
proportion to the weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from custrank.llm.chunks import text_chunks, texts_of
from custrank.operators.rank import ordered_positions
from custrank.session import materialize

BUCKETS = 10_000
LEAST_WORDS = 20
# Words are runs of digits, lower-case letters and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TO_WORDS = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")


def word_runs(text: str, longest: int = 1) -> tuple[int, list[str]]:
    """The number of words, and all runs of 1 to ``longest`` consecutive words, each joined by one space.

    Letters A-Z are lower-cased, others are left. Repeated runs are repeated.
    """
    lowered = text.encode().lower().decode()  # on bytes, lower() changes A-Z only
    words = TO_WORDS.pre_tokenize_str(lowered)
    runs = [word for word, _ in words]
    for length in range(2, longest + 1):
        windows = zip(words, words[length - 1 :])
        runs += [re.sub(BETWEEN_WORDS, " ", lowered[start:end]) for (_, (start, _)), (_, (_, end)) in windows]
    return len(words), runs


def hashed_runs(texts: DataFrame, *keep: str, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``n_words`` and ``features``, the bucket of each run of words, for every ``text``, and the columns ``keep``.

    A bucket is the CRC-32 of the run's UTF-8 bytes modulo ``buckets``. A null text has no words.
    """
    kept = texts.select("text", *keep)
    schema = kept.select(*keep, F.lit(0).cast("long").alias("n_words"), F.array(F.lit(0)).alias("features")).schema
    names = schema.names

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            words, found = [], []
            for text in texts_of(chunk, "text"):
                count, runs = word_runs(text, longest)
                words.append(count)
                found.append(np.fromiter((crc32(run.encode()) % buckets for run in runs), np.int32, len(runs)))
            columns = [*chunk.columns[1:], pa.array(words, pa.int64()), pa.array(found, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return kept.mapInArrow(hash_runs, schema)


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all rows fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("features").flatten().to_numpy(), minlength=buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "runs"])

    sums = hashed.select("features").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs"))
    counts = np.zeros(buckets, np.int64)
    for bucket, runs in sums.collect():  # one row for each bucket
        counts[bucket] = runs
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's shares in target and raw runs, with one more run in every bucket."""
    size, wanted, found = len(raw), int(target.sum()), int(raw.sum())
    ratio = lambda t, s: float((t + 1) * (found + size)) / float((s + 1) * (wanted + size))
    return np.array([math.floor(1000 * math.log(ratio(t, s))) for t, s in zip(target.tolist(), raw.tolist())], np.int64)


def weighted_documents(
    documents: DataFrame, target: DataFrame, *, longest: int = 1, buckets: int = BUCKETS
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row.

    ``target`` has the texts to resemble. All whole texts of both tables are counted; they are cut into words once.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), "text")
    hashed = materialize(hashed_runs(keyed, "doc_id", longest=longest, buckets=buckets), "hashed-runs")
    wanted = bucket_counts(hashed_runs(target, longest=longest, buckets=buckets), buckets)
    gains = documents.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(hashed, buckets), wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            sums = np.concatenate([[0], np.cumsum(gains.value[features.flatten().to_numpy()])])
            sizes = features.value_lengths().to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            columns = [batch.column("doc_id"), batch.column("n_words"), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample_to_target(
    documents: DataFrame,
    target: DataFrame,
    *,
    seed: int,
    percent: int,
    least_words: int = LEAST_WORDS,
    longest: int = 1,
    buckets: int = BUCKETS,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``documents``.

    ``score`` is the weight with Gumbel noise that follows from ``seed`` and doc_id. Of the rows with at least
    ``least_words`` words, ``percent`` in a hundred (rounded down) with the highest scores are drawn and ranked from 1;
    ties go to the smaller doc_id, and repeated rows are drawn one by one. Other rows have no rank. Null and empty texts
    have weight 0; rows without doc_id all have the noise of an empty id and come last among ties.
    """
    drawn_hex = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn_hex, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighted = weighted_documents(documents, target, longest=longest, buckets=buckets)
    scored = materialize(weighted.withColumn("score", F.col("weight") + noise), "scored-documents")

    eligible = F.col("n_words") >= least_words
    ranked = ordered_positions(scored.where(eligible), [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("weight")], out="rank")
    taken = percent * ranked.count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= taken, F.col("rank")))
    return ranked.unionByName(scored.where(~eligible), allowMissingColumns=True).drop("n_words")
