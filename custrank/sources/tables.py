"""Raw export tables: schemas, loading, header normalisation and column contracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMER_PROFILES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("lead_source", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("best_first_option", T.StringType()),
        T.StructField("best_second_option", T.StringType()),
        T.StructField("chosen_product", T.StringType()),
        T.StructField("annual_income", T.DoubleType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("date_of_lead", T.DateType()),
        T.StructField("converted_30d", T.IntegerType()),
    ]
)

ACCOUNT_MASTER = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("account_status", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

TXN_HISTORY = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("narration", T.StringType()),
    ]
)

TXN_RECENT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("narration", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "customer_profiles": CUSTOMER_PROFILES,
    "account_master": ACCOUNT_MASTER,
    "txn_history": TXN_HISTORY,
    "txn_recent": TXN_RECENT,
}


@dataclass(frozen=True)
class RawTables:
    """The four raw exports of one delivery."""

    customers: DataFrame
    accounts: DataFrame
    history: DataFrame
    recent: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet scan of one export; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(folder, name))


def load_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(
        customers=read_table(spark, folder, "customer_profiles"),
        accounts=read_table(spark, folder, "account_master"),
        history=read_table(spark, folder, "txn_history"),
        recent=read_table(spark, folder, "txn_recent"),
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def table_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Time of the last change, bytes and number of files of a table's file or folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(hadoop_path)
    return fs.getFileStatus(hadoop_path).getModificationTime(), content.getLength(), content.getFileCount()


def normalized_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename headers to snake_case (trim, lower case, spaces to underscores).

    Raises when two headers normalise to the same name. Only the schema is
    inspected; no job runs.
    """
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def require_columns(df: DataFrame, required: list[str] | tuple[str, ...], what: str = "table") -> None:
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def with_date_column(df: DataFrame, name: str = "transaction_date") -> DataFrame:
    """Use the first column whose name contains 'date' when ``name`` is absent."""
    if name in df.columns:
        return df
    for column in df.columns:
        if "date" in column:
            return df.withColumnRenamed(column, name)
    return df
