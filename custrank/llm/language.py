"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.llm.chunks import text_chunks, texts_of
from custrank.llm.sizes import bounded_sample

UNDETERMINED = "und"
LONGEST_GRAM = 3
BUCKET_BITS = 15
SMOOTHING = 0.5
TRAINING_DOCUMENTS = 20_000
SPACE = 32


@cache
def letter_table() -> np.ndarray:
    """For every code point: its lower-case form if it is a letter, else a space."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def hashed_grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the grams of each length at every position of the joined texts.

    Also returns the slice bounds of the texts (start, end, start, end, ...) and the
    number of letters of each. A gram belongs to the text in which it starts; the space
    before a text belongs to it too, so that first letters are told from inner ones.
    """
    gap = " " * LONGEST_GRAM
    joined = gap + gap.join(texts) + gap
    codes = letter_table()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    lengths = np.array([len(text) for text in texts])
    starts = LONGEST_GRAM + np.cumsum(lengths + LONGEST_GRAM) - (lengths + LONGEST_GRAM)
    bounds = np.column_stack([starts - 1, starts + lengths]).ravel()
    grams, rolled = [], np.zeros_like(codes)
    for n in range(1, LONGEST_GRAM + 1):
        rolled = rolled[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :]
        mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * n)
        grams.append(mixed >> np.uint32(32 - BUCKET_BITS))
    letters = np.add.reduceat(codes != SPACE, bounds, dtype=np.int64)[::2]
    return grams, bounds, letters


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the gram buckets in each language; a few hundred kilobytes per language."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_probability: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language and posterior probability of each text; ``und`` and 0 where it has no letter."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        grams, bounds, letters = hashed_grams(texts)
        scores = np.empty((len(self.languages), len(texts)))
        for row, table in enumerate(self.log_probability):
            scores[row] = self.log_prior[row]
            for gram in grams:
                scores[row] += np.add.reduceat(table[gram], bounds, dtype=np.float64)[::2]
        best = scores.argmax(axis=0)
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        names = np.array(self.languages, object)[best]
        return np.where(letters > 0, names, UNDETERMINED), np.where(letters > 0, posterior, 0.0)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, bucket, grams), and one with bucket -1 and the number of documents per language."""
    counts: dict[str, np.ndarray] = {}
    for chunk in text_chunks(batches, "text"):
        grams, bounds, _ = hashed_grams(texts_of(chunk, "text"))
        for k, lang in enumerate(chunk.column("lang").to_pylist()):
            own = counts.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
            own[-1] += 1
            for gram in grams:
                own[:-1] += np.bincount(gram[bounds[2 * k] : bounds[2 * k + 1]], minlength=1 << BUCKET_BITS)
    for lang, own in counts.items():
        found = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict(
            {"lang": [lang] * len(found), "bucket": np.where(found == 1 << BUCKET_BITS, -1, found), "grams": own[found]}
        )


def learn_languages(documents: DataFrame, *, max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the whole texts of about ``max_documents`` rows that have a text and a ``lang``.

    Texts are counted by the tasks; the driver gets the sums, one row per language and bucket.
    Without such rows the model knows no language and finds every text undetermined.
    """
    labelled = documents.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sample = bounded_sample(labelled, max_documents, "text")
    sums = (
        sample.mapInArrow(count_grams, "lang string, bucket long, grams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toPandas()
    )
    languages = tuple(sorted(sums["lang"].unique()))
    counts = np.zeros((len(languages), (1 << BUCKET_BITS) + 1))
    counts[sums["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(int), sums["bucket"].to_numpy(int)] = sums["grams"]
    documents_of, grams = counts[:, -1], counts[:, :-1] + SMOOTHING
    return LanguageModel(
        languages,
        np.log(documents_of / max(1, documents_of.sum())),
        np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (posterior probability) of every row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows are
    predicted one by one; an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            names, scores = shared.value.predict(texts_of(chunk, "text"))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel, *, least_score: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose language the model can tell with at least ``least_score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            names, scores = shared.value.predict(texts_of(chunk, "text"))
            yield chunk.filter(pa.array((names != UNDETERMINED) & (scores >= least_score)))

    return documents.mapInArrow(keep, documents.schema)
