"""Reading the corpus tables and choosing joins by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def only_ids(rows: DataFrame, ids: DataFrame, key: str, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Rows whose key is in ``ids`` (one narrow column, already written out).

    The ids are counted first: up to ``limit`` they are sent to every task, so that wide rows are
    filtered where they are read; above it, an ordinary semi join is used.
    """
    small = ids.count() <= limit
    return rows.join(F.broadcast(ids) if small else ids, key, "left_semi")
