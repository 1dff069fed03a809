"""CSV files keep every value, and reports are written in full."""

import pytest
from pyspark.sql import functions as F

from custrank.operators import metrics as met
from custrank.sources import csv_files
from custrank.sources.csv_files import column_profile, load_delivery, read_csv, write_csv
from custrank.sources.tables import SCHEMAS

# Text made up for the test.
TEXTS = ["007", " outer ", 'say "hi", you', "back\\slash", "two\nlines", "a\r\nb", "\r", "#hash", "ünï", '"', "\\", ",", None]


def test_text_survives_a_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(i, text, 0.1 + i) for i, text in enumerate(TEXTS)], "n int, t string, x double")
    write_csv(df.toDF("N", "The Text", "X"), str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), df.withColumnRenamed("t", "the_text").schema)
    assert [tuple(r) for r in back.orderBy("n").collect()] == [tuple(r) for r in df.orderBy("n").collect()]


def test_column_profile(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("", 2), (None, 1)], "t string, n int")
    found = {r.column_name: tuple(r)[3:] for r in column_profile(df, "x").collect()}
    assert found == {"t": (4, 2, 1), "n": (4, 3, 2)}
    assert [tuple(r)[3:] for r in column_profile(df.limit(0), "x").collect()] == [(0, 0, 0)] * 2


def test_delivery_gives_the_original_tables(spark, odd_folder, tmp_path):
    for name in SCHEMAS:
        write_csv(spark.read.parquet(f"{odd_folder}/{name}.parquet"), f"{tmp_path}/in/{name}.csv")
    load_delivery(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    for name in SCHEMAS:
        original = spark.read.parquet(f"{odd_folder}/{name}.parquet")
        texts = [c for c, t in original.dtypes if t == "string"]
        original = original.withColumns({c: F.nullif(c, F.lit("")) for c in texts})
        loaded = spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        assert loaded.dtypes == original.dtypes
        assert sorted(map(str, loaded.collect())) == sorted(map(str, original.collect()))


def test_transactions_without_amount_are_refused(spark, odd_folder, tmp_path):
    for name in SCHEMAS:
        write_csv(spark.read.parquet(f"{odd_folder}/{name}.parquet").drop("amount"), f"{tmp_path}/in/{name}.csv")
    with pytest.raises(ValueError, match="amount"):
        load_delivery(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_metrics_of_no_rows_are_one_row(spark):
    empty = spark.createDataFrame([], "customer_id string, y int, s double")
    assert [tuple(r) for r in met.roc_auc(empty, "y", "s").collect()] == [(None, 0, 0)]
    assert met.regression_metrics(empty, "y", "s").count() == met.directional_accuracy(empty, "y", "s").count() == 1


def test_large_tables_are_written_as_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_ROWS", 10)
    write_csv(spark.range(25).coalesce(1), str(tmp_path / "t"))
    assert len(list((tmp_path / "t").glob("part-*.csv"))) == 3
    assert read_csv(spark, str(tmp_path / "t")).count() == 25
