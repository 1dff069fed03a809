"""Lookup of one lead: the right record, found by reading a small part of the table."""

from pyspark.sql import functions as F

from custrank.operators import explore as exp
from custrank.plans import jobs
from custrank.session import scratch_path, written_once


def rows_scanned(found) -> int:
    """Rows that the file scan of ``found`` hands on, from Spark's own metrics."""
    found.collect()
    plan = found._jdf.queryExecution().executedPlan()
    while plan.children().nonEmpty():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_lookup_reads_few_rows(spark):
    # Made-up ids: only even numbers occur, in no order.
    leads = spark.range(0, 40_000, 2).select(F.format_string("C%06d", "id").alias("customer_id"), (F.col("id") % 9).alias("lead_score"))
    options = {key: 1_000 if value == exp.LOOKUP_GROUP_ROWS else value for key, value in exp.LOOKUP_FILES.items()}
    table = written_once(spark, scratch_path(spark, "lookup"), lambda: exp.sorted_for_lookup(leads.orderBy(F.rand(1))), options)
    known, unknown = exp.customer_lookup(table, "C012346"), exp.customer_lookup(table, "C012347")
    assert 1 <= rows_scanned(known) <= 1_000 and known.count() == 1
    assert rows_scanned(unknown) == 0 and unknown.count() == 0


def test_lookup_finds_any_lead_and_the_best_by_default(spark, small_folder):
    leads = {row.customer_id: row for row in jobs.lead_explorer_filter(spark, small_folder).collect()}
    drivers = {row.customer_id: row.top_drivers for row in jobs.per_lead_drivers(spark, small_folder).collect()}
    best = jobs.top_leads(spark, small_folder).where("position = 1").first().customer_id
    for wanted, key in [(None, best), (min(leads), min(leads))]:
        (found,) = jobs.customer_lookup(spark, small_folder, wanted).collect()
        assert (found.customer_id, found.top_drivers) == (key, drivers.get(key))
        assert (found.lead_score, found.expected_value, found.best_first_option) == (
            leads[key].lead_score, leads[key].expected_value, leads[key].best_first_option,
        )
    assert jobs.customer_lookup(spark, small_folder, "nobody").count() == 0
