"""Toxicity by a chain of linear classifiers.

The categories have an order. Each has a logistic model over hashed words and over the
probabilities of the categories before it. In training, these probabilities come from
models that have not seen the row (out-of-fold), as they will when the chain is used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.llm.chunks import text_chunks, texts_of
from custrank.llm.hashed_words import ALPHANUMERIC, hashed_words

BUCKET_BITS = 18
BEGINNINGS = (4, 5)
CHOSEN_WORDS = 400
FOLDS = 4
PENALTY = 1.0


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every word and of its first four and five letters, repeats included.

    Beginnings stand for inflected and compound forms that training has not seen.
    """
    *hashes, until = hashed_words(texts, ALPHANUMERIC, BEGINNINGS)
    rows = np.repeat(np.arange(len(texts)), np.diff(until, prepend=0))
    buckets = np.concatenate([x >> np.uint64(64 - BUCKET_BITS) for x in hashes]).astype(np.int64)
    return np.tile(rows, len(hashes)), buckets


def distinct(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows << BUCKET_BITS | buckets)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def probability(category: str) -> str:
    return f"{category}_probability"


@dataclass(frozen=True)
class Link:
    """The model of one category: a weight for each bucket, for each earlier category, and a constant."""

    buckets: np.ndarray
    word_weights: np.ndarray
    earlier_weights: np.ndarray
    constant: float

    def predict(self, rows: np.ndarray, buckets: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probabilities from distinct (row, bucket) pairs and one line of earlier probabilities per row."""
        at = np.minimum(np.searchsorted(self.buckets, buckets), max(0, len(self.buckets) - 1))
        known = self.buckets[at] == buckets if len(self.buckets) else np.zeros(len(buckets), bool)
        score = np.bincount(rows[known], self.word_weights[at[known]], minlength=len(earlier))
        return 1 / (1 + np.exp(-np.clip(score + earlier @ self.earlier_weights + self.constant, -30, 30)))


def fit_link(rows: np.ndarray, buckets: np.ndarray, earlier: np.ndarray, label: np.ndarray, used: np.ndarray) -> Link:
    """Logistic regression on the rows where ``used`` holds, by Newton's method.

    The words are those whose log-odds ratio between the two labels is surest, and that ratio scales them.
    """
    size = 1 << BUCKET_BITS
    positive, negative = (np.bincount(buckets[(used & (label == k))[rows]], minlength=size) + 0.5 for k in (1, 0))
    n_positive, n_negative = (used & (label == 1)).sum() + 1.0, (used & (label == 0)).sum() + 1.0
    ratio = np.log(positive / n_positive) - np.log(negative / n_negative)
    sureness = np.abs(ratio) / np.sqrt(1 / positive + 1 / negative)
    chosen = np.sort(np.argsort(-sureness, kind="stable")[:CHOSEN_WORDS])
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    inputs = np.zeros((len(label), len(chosen)))
    own = place[buckets] >= 0
    inputs[rows[own], place[buckets[own]]] = ratio[buckets[own]]
    inputs = np.column_stack([inputs, earlier, np.ones(len(label))])[used]
    wanted, weights = label[used], np.zeros(inputs.shape[1])
    penalty = np.full(len(weights), PENALTY)
    for _ in range(12):
        predicted = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (predicted - wanted) + penalty * weights
        curvature = (inputs * (predicted * (1 - predicted))[:, None]).T @ inputs + np.diag(penalty)
        step = np.linalg.solve(curvature, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    words = len(chosen)
    return Link(chosen, weights[:words] * ratio[chosen], weights[words:-1], float(weights[-1]))


@dataclass(frozen=True)
class ToxicityChain:
    categories: tuple[str, ...]
    links: tuple[Link, ...]

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """A line for each text with the probability of each category."""
        rows, buckets = word_buckets(texts)
        used = np.zeros(1 << BUCKET_BITS, bool)
        for link in self.links:
            used[link.buckets] = True
        rows, buckets = distinct(rows[used[buckets]], buckets[used[buckets]])
        found = np.zeros((len(texts), len(self.links)))
        for k, link in enumerate(self.links):
            found[:, k] = link.predict(rows, buckets, found[:, :k])
        return found

    def predict(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and ``<category>_probability`` for every row, from its whole text; null counts as empty."""
        shared = documents.sparkSession.sparkContext.broadcast(self)
        names = [probability(category) for category in self.categories]

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches, "text"):
                found = shared.value.probabilities(texts_of(chunk, "text"))
                columns = [chunk.column("doc_id"), *(pa.array(np.ascontiguousarray(x)) for x in found.T)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names])

        schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in names)])
        return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def fit_chain(labelled: DataFrame, categories: Sequence[str], *, folds: int = FOLDS) -> ToxicityChain:
    """Fit on ``text`` and a 0/1 column for every category, in the order given.

    ``labelled`` must be a bounded sample: its distinct word numbers are fitted on the driver. Rows with
    a null label are left out. Equal texts fall in one fold. Without any rows, every probability is one half.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            rows, buckets = distinct(*word_buckets(texts_of(chunk, "text")))
            own = np.split(buckets.astype(np.int32), np.searchsorted(rows, np.arange(1, chunk.num_rows)))
            yield chunk.drop_columns(["text"]).append_column("buckets", pa.array([x.tobytes() for x in own], pa.binary()))

    labels = [F.col(category).cast("double").alias(f"label_{k}") for k, category in enumerate(categories)]
    known = labelled.select("text", F.xxhash64("text").alias("text_key"), *labels).dropna(subset=[f"label_{k}" for k in range(len(labels))])
    schema = ", ".join(["text_key long", *(f"label_{k} double" for k in range(len(labels))), "buckets binary"])
    sample = known.mapInArrow(describe, schema).toPandas().sort_values("text_key", kind="stable")

    each = [np.frombuffer(x, np.int32) for x in sample["buckets"]]
    rows, buckets = np.repeat(np.arange(len(each)), [len(x) for x in each]), np.concatenate([np.empty(0, np.int32), *each])
    fold, earlier, links = sample["text_key"].to_numpy(np.int64) % folds, np.zeros((len(each), 0)), []
    for k in range(len(categories)):
        label = sample[f"label_{k}"].to_numpy(float)
        links.append(fit_link(rows, buckets, earlier, label, np.ones(len(each), bool)))
        unseen = np.zeros(len(each))
        for n in range(folds if k + 1 < len(categories) else 0):
            predicted = fit_link(rows, buckets, earlier, label, fold != n).predict(rows, buckets, earlier)
            unseen[fold == n] = predicted[fold == n]
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(tuple(categories), tuple(links))
