"""Delimited text files with header lines: deliveries of exports coming in, report tables going out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custrank.sources.tables import SCHEMAS, normalize_columns, require_columns, with_date_column

# Quotes within text are doubled and backslashes are plain characters, as spreadsheets write them.
FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A file with line breaks in its text is read by one task, so no file may grow with the table.
FILE_ROWS = 500_000


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text in full precision, lists joined with '; '."""
    lists = {f.name for f in df.schema if isinstance(f.dataType, T.ArrayType)}
    return df.select(*[(F.array_join(c, "; ") if c in lists else F.col(c).cast("string")).alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files into the folder ``path``, in place of a table exported there before.

    Null and empty text become empty fields.
    """
    as_text(df).write.mode("overwrite").options(**FORMAT, emptyValue="", maxRecordsPerFile=FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = T.StructType()) -> DataFrame:
    """CSV files with columns found by their normalised header names and typed by ``schema`` (others stay text).

    Empty fields and values that their type cannot hold are null. Text may hold line breaks, so
    each file is read by one task: large exports should come as many files.
    """
    types = {field.name: field.dataType for field in schema}
    text = normalize_columns(spark.read.options(**FORMAT, multiLine=True).csv(path))
    return text.select(*[F.nullif(c, F.lit("")).try_cast(types.get(c, T.StringType())).alias(c) for c in text.columns])


def column_profile(df: DataFrame, source: str) -> DataFrame:
    """Rows, known values and distinct values of each column; empty text is not a known value."""
    places = [(source, place, name) for place, name in enumerate(df.columns, start=1)]
    names = df.sparkSession.createDataFrame(places, "source string, position int, column_name string")
    values = as_text(df).unpivot([], df.columns, "column_name", "value").withColumn("value", F.nullif("value", F.lit("")))
    # Equal values are counted before they are compared, so frequent ones cost one row each.
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
        F.count("value").alias("distinct_values"),
    )
    return names.join(profile, "column_name", "left").fillna(0).select(*names.columns, "rows", "non_null", "distinct_values")


def load_delivery(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the CSV exports ``<table>.csv`` of ``folder`` into typed tables ``<table>.parquet`` under ``out``
    and return the column profile of all of them."""
    profiles = None
    for name, schema in SCHEMAS.items():
        export = read_csv(spark, f"{folder}/{name}.csv", schema)
        if name.startswith("txn_"):
            export = with_date_column(export)
            require_columns(export, ("customer_id", "amount", "transaction_date"), name)
        export.write.parquet(f"{out}/{name}.parquet")
        profile = column_profile(spark.read.parquet(f"{out}/{name}.parquet"), name)
        profiles = profile if profiles is None else profiles.unionByName(profile)
    return profiles
