"""Benchmark decontamination: documents that hold most of a test item, however long they are.

Items are sets of word shingles. Their containment in a document, the share of their
shingles that it has, does not fall with the document's length as similarity does.
The search is by MinHash sketches partitioned by item size. For each class of sizes,
the sketch has the k smallest shingle hashes of an item, where k is one more than the
number of shingles that an item of the class can lack and still be contained. Any
document that contains an item therefore has one of its sketch hashes at least, and no
item is missed. Found pairs are then verified by their exact containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrank.llm.sizes import broadcast_below
from custrank.session import materialize

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
# Items of fewer words occur in documents by chance.
SHORTEST_ITEM_WORDS = 3


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that case, punctuation and line breaks don't matter."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def runs_of_words(length: int, call: str) -> Column:
    """``call``, such as ``xxhash64(%s)``, for each run of ``length`` words in the array column ``words``; none if it is shorter or null."""
    run = ", ".join(f"words[i + {k}]" for k in range(length))
    return F.expr(
        f"CASE WHEN size(words) >= {length} THEN transform(sequence(0, size(words) - {length}), i -> {call % run})"
        " ELSE array() END"
    )


def item_sketches(items: DataFrame, least: float) -> DataFrame:
    """``item_key`` and ``shingle`` (a hash) for the sketch of every item with the array ``hashes``."""
    sizes = F.size("hashes")
    largest_of_class = F.pow(F.lit(2), F.ceil(F.log2(sizes)))
    may_lack = F.floor(largest_of_class * (1 - least) + 1e-9).cast("int")
    return items.where(sizes > 0).select("item_key", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), may_lack + 1)).alias("shingle"))


def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    least_containment: float = LEAST_CONTAINMENT,
) -> DataFrame:
    """A row for every document and item of which it has at least ``least_containment`` of the distinct shingles.

    Columns: ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles``, ``containment`` and
    ``text_key`` (a hash of the document's text). An item of fewer than ``shingle_words`` words is one
    shingle of its own length. Null or empty texts, and items of fewer than ``SHORTEST_ITEM_WORDS`` words,
    match nothing. Repeated documents are reported one by one,
    items with the same id and words once. Other columns of either table are not read.
    """
    worded = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(shingle_words))
    # No more lengths than a shingle has words.
    found_lengths = {row[0] for row in worded.select(size).distinct().collect()}
    lengths = [n for n in range(SHORTEST_ITEM_WORDS, shingle_words) if n in found_lengths] + [shingle_words]

    def own_runs(call: str) -> Column:
        fitting = F.when(size == lengths[0], runs_of_words(lengths[0], call))
        for length in lengths[1:]:
            fitting = fitting.when(size == length, runs_of_words(length, call))
        return F.array_distinct(F.coalesce(fitting, F.array()))

    texts_of, hashes_of = "concat_ws(' ', %s)", "xxhash64(%s)"
    shingles = F.array_distinct(F.concat(*[runs_of_words(length, texts_of) for length in lengths]))
    hashes = F.concat(*[runs_of_words(length, hashes_of) for length in lengths])
    items = worded.select("item_id", own_runs(texts_of).alias("shingles"), own_runs(hashes_of).alias("hashes"))
    items = materialize(items.distinct().withColumn("item_key", F.xxhash64("shingles")), "benchmark-items")
    sketches = materialize(item_sketches(items, least_containment).distinct(), "benchmark-sketches")

    text_key = F.xxhash64("text").alias("text_key")
    hashed = documents.select(text_key, words_of(F.col("text")).alias("words")).select(
        "text_key", F.explode(hashes).alias("shingle")
    )
    found = hashed.join(broadcast_below(sketches), "shingle").select("text_key", "item_key").distinct()
    found = materialize(found, "benchmark-candidates")

    candidates = documents.select("doc_id", "text", text_key).join(broadcast_below(found), "text_key")
    candidates = candidates.select("doc_id", "text_key", "item_key", words_of(F.col("text")).alias("words"))
    shared = F.size(F.array_intersect("shingles", "own"))
    return (
        candidates.select("doc_id", "text_key", "item_key", shingles.alias("own"))
        .join(broadcast_below(items), "item_key")
        .select(
            "doc_id",
            "item_id",
            shared.alias("shared_shingles"),
            F.size("shingles").alias("item_shingles"),
            (shared / F.size("shingles")).alias("containment"),
            "text_key",
        )
        .where(F.col("containment") >= least_containment)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    least_containment: float = LEAST_CONTAINMENT,
) -> DataFrame:
    """The rows, with all their columns, whose text contains no benchmark item."""
    found = contained_items(documents, benchmark, shingle_words=shingle_words, least_containment=least_containment)
    keys = materialize(found.select(F.col("text_key").alias("_contaminated")).distinct(), "contaminated")
    kept = documents.join(broadcast_below(keys), F.xxhash64(documents["text"]) == keys["_contaminated"], "left_anti")
    return kept.select(documents.columns)
