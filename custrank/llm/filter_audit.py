"""How filters interact: what each one removes when they run one after another, in every order.

Every row that fails a filter enters that filter's posting list. Lists are kept by part of
the table and by range of doc_ids, so that a large part is many short lists. A list holds
the places of its rows within the range, in ascending order. Merging lists gives the rows
that fail any of several filters; the merge gallops, that is, it copies whole runs of places
that no other list interrupts. What a filter removes after others is the difference of two
such unions. Their sizes, summed over all ranges, answer for every order of the filters.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrank.session import materialize

RANGE_ROWS = 1 << 16
# White space that separates words.
SPACES = r"[\x20\x09-\x0D]+"


def text_checks(text: Column) -> dict[str, Column]:
    """Filters on a whole text; each is true where the text fails. A null text counts as empty.

    A: under 200 words. B: fewer than half of its words are distinct. C: over 2 % capital letters A-Z.
    D: holds one of ``# $ % & * |``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def with_repeats(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: whether a row with a smaller doc_id has the same ``key``; false without a doc_id.

    The first doc_id of each key is matched by doc_id and key together, so copies of one text never meet in one task.
    """
    first = rows.groupBy(key).agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    matched = rows.join(first, ["doc_id", key], "left")
    return matched.withColumn(out, F.col("_first").isNull() & F.col("doc_id").isNotNull()).drop("_first")


def posting_lists(rows: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """``part``, ``doc_ids`` (ascending, up to ``RANGE_ROWS``) and ``lists``: the places of the rows where each
    of the boolean columns ``filters`` and ``marks`` holds, in that order."""
    flags = [*filters, *marks]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, doc_ids, lists = None, [], [[] for _ in flags]

        def posting() -> pa.RecordBatch:
            columns = [
                pa.array([part], pa.string()),
                pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([lists], pa.list_(pa.list_(pa.int32()))),
            ]
            return pa.RecordBatch.from_arrays(columns, ["part", "doc_ids", "lists"])

        for batch in batches:
            for own, doc_id, *holds in zip(*(column.to_pylist() for column in batch.columns)):
                if doc_ids and (own != part or len(doc_ids) == RANGE_ROWS):
                    yield posting()
                    doc_ids, lists = [], [[] for _ in flags]
                part = own
                for places, flag in zip(lists, holds):
                    if flag:
                        places.append(len(doc_ids))
                doc_ids.append(doc_id)
        if doc_ids:
            yield posting()

    ordered = rows.select("part", "doc_id", *flags).repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return ordered.mapInArrow(collect, "part string, doc_ids array<long>, lists array<array<int>>")


def gallop(places: list[int], start: int, bound: int) -> int:
    """The first index from ``start`` on whose place is ``bound`` or more: steps double until they pass it, then a bisection."""
    step = 1
    while start + step < len(places) and places[start + step] < bound:
        step *= 2
    return bisect_left(places, bound, start + step // 2, min(start + step, len(places)))


def union(lists: Sequence[list[int]]) -> list[int]:
    """The places in any of the ascending lists, each once, in order."""
    lists = [places for places in lists if places]
    heads = [(places[0], k, 0) for k, places in enumerate(lists)]
    heapify(heads)
    merged: list[int] = []
    while len(heads) > 1:
        _, k, start = heappop(heads)
        places, bound = lists[k], heads[0][0]
        if places[start] == bound:  # the other list brings it
            stop = start + 1
        else:
            stop = gallop(places, start, bound)
            merged += places[start:stop]
        if stop < len(places):
            heappush(heads, (places[stop], k, stop))
    for _, k, start in heads:
        merged += lists[k][start:]
    return merged


def common(places: list[int], others: list[int]) -> list[int]:
    """The places in both ascending lists."""
    short, long = sorted((places, others), key=len)
    found, at = [], 0
    for place in short:
        if at == len(long):
            break
        at = gallop(long, at, place)
        if at < len(long) and long[at] == place:
            found.append(place)
    return found


def union_sizes(postings: DataFrame, filters: int, marks: int = 0) -> DataFrame:
    """One row per ``part`` with ``sizes``: an array for all rows and one for each mark, which holds at index s how
    many rows fail any filter of the set s (its binary digits name the filters) and, last, how many rows there are."""
    sets = 1 << filters

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, doc_ids, lists in zip(*(column.to_pylist() for column in batch.columns)):
                failing, sizes = lists[:filters], []
                for marked in [None, *lists[filters:]]:
                    own = failing if marked is None else [common(places, marked) for places in failing]
                    sizes += [len(union([own[k] for k in range(filters) if chosen >> k & 1])) for chosen in range(sets)]
                    sizes.append(len(doc_ids) if marked is None else len(marked))
                rows = pa.array(range(len(sizes)), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(sizes)), rows, pa.array(sizes, pa.int64())], ["part", "place", "size"])

    counted = postings.mapInArrow(measure, "part string, place int, size long").groupBy("part", "place").agg(F.sum("size").alias("size"))
    # As many values in each part as there are sets of filters and marks.
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "size"))), lambda x: x["size"])
    cut = F.transform(F.sequence(F.lit(0), F.lit(marks)), lambda k: F.slice("_sizes", k * (sets + 1) + 1, sets + 1))
    return counted.groupBy("part").agg(in_order.alias("_sizes")).select("part", cut.alias("sizes"))


def audit_filters(rows: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Counts of what the filters do in every order, one row per ``part``, ``filter_order`` and ``step`` (from 1).

    ``rows`` has ``part``, ``doc_id`` and boolean columns: ``filters`` with names of one letter, true where the row
    fails, and ``marks``. Null flags count as false. ``kept``: rows left after the step. ``removed``: rows that its
    filter removes there. ``redundant``: rows that fail it but went before. ``unique_fails``: rows that fail no other.
    ``shapley``: rows that the filter removes, summed over all orders. ``<mark>_lost``: removed rows with that mark.
    Repeated rows and rows without a doc_id count one by one; an empty table gives no rows.
    """
    sizes = union_sizes(materialize(posting_lists(rows, filters, marks), "filter-postings"), len(filters), len(marks))
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = sizes.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))

    digit = F.create_map(*[x for k, name in enumerate(filters) for x in (F.lit(name), F.lit(1 << k))])
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    letters = F.when(F.col("step") > 1, F.split(earlier, "")).otherwise(F.array().cast("array<string>"))
    before = F.aggregate(letters, F.lit(0), lambda s, name: s + F.coalesce(digit[name], F.lit(0)))
    steps = steps.withColumns({"_filter": F.substring("filter_order", F.col("step"), F.lit(1)), "_before": before})
    steps = steps.withColumn("_own", digit[F.col("_filter")])

    everyone = (1 << len(filters)) - 1
    failing = lambda chosen, mark=0: F.col("sizes")[mark][chosen]
    removed = lambda mark=0: failing(F.col("_before") + F.col("_own"), mark) - failing(F.col("_before"), mark)
    counted = steps.select(
        "part",
        "filter_order",
        "step",
        "_filter",
        (failing(everyone + 1) - failing(F.col("_before") + F.col("_own"))).alias("kept"),
        removed().alias("removed"),
        (failing(F.col("_own")) - removed()).alias("redundant"),
        (failing(everyone) - failing(everyone - F.col("_own"))).alias("unique_fails"),
        *[removed(k).alias(f"{mark}_lost") for k, mark in enumerate(marks, 1)],
    )
    # A part has one row for each order and filter.
    totals = counted.groupBy("part", "_filter").agg(F.sum("removed").alias("shapley"))
    return counted.join(totals, ["part", "_filter"]).drop("_filter")
