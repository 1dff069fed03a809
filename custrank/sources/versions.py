"""Partitioned tables that change without touching what did not change.

A table is a folder of versions ``v=<n>``. Each holds only the partitions that it
changed, and counts once Spark has marked it with ``_SUCCESS``. The table is the newest
counting version of every partition. So a change rewrites no files: a failed one leaves
the table as it was, and readers of the state before are not disturbed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def version_numbers(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all versions, failed ones too, in ascending order."""
    return sorted(int(name[2:]) for name in folder_names(spark, table) if name.startswith("v="))


def newest_partitions(spark: SparkSession, table: str, before: int | None = None) -> dict[str, str]:
    """The folder that holds each partition (``column=value``) now, or held it before version ``before``."""
    newest = {}
    for version in version_numbers(spark, table):
        names = folder_names(spark, f"{table}/v={version}")
        if "_SUCCESS" in names and (before is None or version < before):
            newest |= {name: f"{table}/v={version}/{name}" for name in names if "=" in name}
    return newest


def read_partitions(spark: SparkSession, paths: Iterable[str], schema: T.StructType) -> DataFrame:
    """The rows in these partition folders, without the partition column."""
    paths = list(paths)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
