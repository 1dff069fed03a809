"""Session helpers: building a session and locating shared scratch space.

Intermediate tables that cut lineage are written under the cluster's
``spark.checkpoint.dir`` (a shared, fault-tolerant folder). A private folder
is created only when the setting is absent and the master is local.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "custrank", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="custrank-ckpt-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, for files that outlive the session; without
    that setting the session's own checkpoint folder."""
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir") or ensure_checkpoint_dir(spark)).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique per call."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/custrank/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as parquet under a fresh scratch folder and return the table read back.

    Used where one plan feeds several passes: later passes read the written
    columns (pruned to what each needs) instead of recomputing the plan from
    the raw exports, and a lost executor costs a re-read, not a recompute.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def written_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], options: Mapping[str, str | int] | None = None
) -> DataFrame:
    """The table at ``path``, which is built and written, with these Parquet ``options``, first if it is not there.

    It appears there whole: it is written beside ``path`` and renamed. When two sessions
    build it at once, the first to finish provides it.
    """
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(path)
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(final):
        own = f"{path}-{uuid.uuid4().hex}"
        build().write.options(**(options or {})).parquet(own)
        if files.exists(final) or not files.rename(jvm.org.apache.hadoop.fs.Path(own), final):
            return spark.read.parquet(own)
    return spark.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
