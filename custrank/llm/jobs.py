"""Named jobs: each applies one operator to whole tables of a folder, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custrank.llm import (
    chunked_bpe,
    contamination,
    filter_audit,
    importance,
    language,
    mixture,
    repeated_spans,
    shards,
    simhash,
    target_resampling,
    token_planes,
    toxicity,
    vector_search,
)
from custrank.llm.sizes import bounded_sample
from custrank.session import materialize, scratch_path

SHARDS = 24
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LABELLED_DOCUMENTS = 10_000
TOXIC_FROM = 0.5
# Labels only say whether a document is toxic. These words sort the toxic ones into finer categories for training.
TOXIC_CATEGORIES = {
    "insult": ["idiot", "moron", "loser", "clown", "stupid"],
    "contempt": ["scum", "trash", "worthless", "pathetic", "disgusting"],
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in four, by its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def encoded_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token planes, read them back and give each one's place, length and checksum."""
    out = scratch_path(spark, "tokens")
    token_planes.write_tokens(table(spark, folder, "documents"), out, tokenizer_path(), END_ID)
    return token_planes.read_tokens(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    narrow = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.assign_shards(materialize(narrow, "sizes"), SHARDS, "doc_id", "text_crc32", "size")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is never learned from."""
    documents = table(spark, folder, "documents")
    model = language.learn_languages(documents.where(F.col("doc_id").isNotNull() & ~held_out()))
    return language.predict_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, one row for each item."""
    found = contamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.drop("text_key")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics have tempered shares of the tokens."""
    return mixture.sample_mixture(table(spark, folder, "documents")).select(
        "doc_id",
        "source",
        "lang",
        F.col("mix_topic").alias("topic"),
        F.col("mix_tokens").alias("tokens"),
        F.col("mix_probability").alias("probability"),
        F.col("mix_weight").alias("weight"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def labelled_documents(spark: SparkSession, folder: str, chosen: Column) -> DataFrame:
    """Texts with their labels for about ``LABELLED_DOCUMENTS`` of the rows of ``labels`` where ``chosen`` holds."""
    sample = bounded_sample(table(spark, folder, "labels").where(chosen), LABELLED_DOCUMENTS, "doc_id")
    # Bounded by the sample's size.
    return table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents resampled to resemble those labelled as good."""
    return importance.resample(table(spark, folder, "documents"), labelled_documents(spark, folder, F.col("quality") == 1))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages that occur earlier in the collection, and their texts without these."""
    return repeated_spans.remove_repeated_spans(table(spark, folder, "documents"))


def toxicity_chain(labelled: DataFrame) -> toxicity.ToxicityChain:
    """The chain insult, contempt, toxic, learned from documents with a ``toxic`` label.

    ``toxic`` comes last, so that the finer categories count in the decision.
    """
    finer = {
        name: F.when(F.col("text").rlike(rf"(?i)\b({'|'.join(terms)})\b"), F.col("toxic")).otherwise(0)
        for name, terms in TOXIC_CATEGORIES.items()
    }
    return toxicity.fit_chain(labelled.withColumns(finer), [*TOXIC_CATEGORIES, "toxic"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are probably toxic, with the probability of each category."""
    chain = toxicity_chain(labelled_documents(spark, folder, F.col("toxic").isNotNull()))
    return chain.predict(table(spark, folder, "documents")).where(F.col("toxic_probability") >= TOXIC_FROM)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order; E fails repeated texts."""
    checks = filter_audit.text_checks(F.col("text"))
    rows = table(spark, folder, "documents").select(
        F.coalesce("source", F.lit("")).alias("part"),
        "doc_id",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key"),
        *[x.alias(name) for name, x in checks.items()],
    )
    rows = filter_audit.with_repeats(materialize(rows, "text-checks"), "text_key", "E")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    rows = materialize(rows.join(labels, "doc_id", "left"), "filter-failures")
    return filter_audit.audit_filters(rows, [*checks, "E"], ["good", "toxic"])


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts; a tenth of those with 20 words or more is drawn."""
    documents, benchmark = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return target_resampling.resample_to_target(documents, benchmark, seed=2024, percent=10)


def multilingual_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and checksums of its ids and of the text decoded from them."""
    ranks = tokenizer_path(RANKS_FILE)
    decoded = chunked_bpe.decode_texts(chunked_bpe.encode_texts(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("octets", 256).alias("decoded_sha256"),
    )
