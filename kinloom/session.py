"""Session helpers: recommended settings, timestamps and shared scratch locations."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for. Static broadcast planning is off, because it trusts size
# estimates that a filter or an explode can make wrong by orders of magnitude. AQE re-plans
# joins from measured shuffle sizes instead: it turns a sort-merge join into a broadcast only
# when the materialised side is under its threshold (the driver holds several such sides at once), and splits skewed partitions (a hot tenant
# or a shared dummy number) across several tasks.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "kinloom", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs assume to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from text ('2024-12-31 13:00:00') or a naive datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_datetime(value) -> _dt.datetime:
    """Parse a run time given as text or datetime into a naive datetime."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return _dt.datetime.fromisoformat(str(value))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs cut long lineages by writing there, so the folder must be reachable from every
    executor (object storage or a distributed file system on a cluster).
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark)}/kinloom-{label}-{uuid.uuid4().hex}"


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with ``scratch_path`` (or one inside it)."""
    if "/kinloom-" not in path:
        raise ValueError(f"not a scratch folder: {path}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def written(df, label: str):
    """Write a DataFrame to a fresh scratch folder and read it back, which cuts its lineage.

    Unlike an in-memory or executor-local copy, the files survive the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """The catalog's warehouse folder, where managed tables and published history live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
