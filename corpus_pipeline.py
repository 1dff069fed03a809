"""From raw documents to token files, in five stages.

Each stage is a function of (spark, documents, folder). All but the last return rows of
``documents`` with their columns; the last returns the encoded token chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custrank.llm import contamination, language, mixture, simhash, token_planes
from custrank.llm.jobs import END_ID, table, tokenizer_path
from custrank.session import materialize, scratch_path

# The workers of the token stage also run the other stages, so they keep fewer words than they would alone.
CACHED_WORD_BYTES = 32 << 20


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs, language.learn_languages(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_distance=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return contamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have tempered shares of the tokens; rare documents may repeat."""
    return mixture.repeat_by_weight(mixture.sample_mixture(docs)).select(docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encoded documents as compressed planes of token ids."""
    out = scratch_path(spark, "tokens")
    token_planes.write_tokens(docs, out, tokenizer_path(), END_ID, cached_bytes=CACHED_WORD_BYTES)
    return token_planes.read_chunks(spark, out)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source_mixture", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is written and read again by the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
