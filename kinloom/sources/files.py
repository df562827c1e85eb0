"""File and catalog table I/O: declared-schema scans, partitioned writes, external and registered tables."""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinloom import schemas

_SAFE_NAME = re.compile(r"^[A-Za-z0-9_]+$")


def safe_identifier(name: str) -> str:
    """Return ``name`` if it is a plain identifier (letters, digits, underscores), else raise."""
    if not isinstance(name, str) or not _SAFE_NAME.match(name):
        raise ValueError(f"unsafe table or view name: {name!r}")
    return name


def read_files(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
               recursive: bool = False) -> DataFrame:
    """Scan Parquet or ORC files, binding columns by name through a declared schema.

    Declared columns missing from the files read as NULL; file columns not declared are not
    read, so the scan is pruned to the declared columns. Filters applied later are pushed into
    the scan. ``recursive`` reads every file below ``path`` without partition discovery.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def read_partitioned(spark: SparkSession, path: str, fmt: str = "parquet",
                     schema: T.StructType | None = None) -> DataFrame:
    """Scan a table stored in nested ``column=value`` folders, keeping the partition values.

    Partition columns are discovered from the folder names and typed by inference; the
    default-partition folder reads back as NULL.
    """
    reader = spark.read.format(fmt).option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the five source tables under ``source_dir`` (``<name>.parquet``) with its fixed schema."""
    return read_files(spark, f"{source_dir.rstrip('/')}/{name}.parquet", "parquet", schemas.SOURCES[name])


def _plain(path: str) -> str:
    """A path without the local scheme and a trailing slash, for comparison."""
    return "/" + path.removeprefix("file:").strip("/") if path.startswith(("file:", "/")) else path.rstrip("/")


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog database, optionally at an explicit location (the per-schema folder)."""
    safe_identifier(name)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")
    stored = spark.catalog.getDatabase(name).locationUri
    if location and _plain(stored) != _plain(location):
        raise ValueError(f"database {name} already lies at {stored}")


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Before a partitioned write, let AQE group rows by partition value, splitting large
    values over several tasks, so each folder gets few files and no task writes a whole hot value."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                path: str | None = None, fmt: str = "parquet", compression: str = "snappy") -> None:
    """Write a catalog table; with ``path`` it is external (dropping it keeps the files)."""
    for part in name.split("."):
        safe_identifier(part)
    w = _rebalanced(df, partition_by).write.format(fmt).mode(mode).option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def write_files(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                fmt: str = "parquet", compression: str = "snappy") -> None:
    """Write files (no catalog entry), optionally in nested partition folders."""
    w = _rebalanced(df, partition_by).write.format(fmt).mode(mode).option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema: T.StructType | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Expose existing files as a catalog table without copying; discover its partitions.

    With a schema the table is declared column by column (partition columns last, as Spark
    stores them); without one the schema is read from the files.
    """
    for part in name.split("."):
        safe_identifier(part)
    for c in partition_by:
        safe_identifier(c)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    location = path.replace("'", "")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    if schema is not None:
        ordered = [f for f in schema.fields if f.name not in partition_by] + \
                  [f for f in schema.fields if f.name in partition_by]
        cols = ", ".join(f"{safe_identifier(f.name)} {f.dataType.simpleString()}" for f in ordered)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt}{parts} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING {fmt}{parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def create_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Create or replace a persistent catalog view."""
    for part in name.split("."):
        safe_identifier(part)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
    return spark.table(name)


def year_from_path(column: str = "year") -> F.Column:
    """Recover a ``column=value`` partition value from the file path of each row."""
    return F.regexp_extract(F.col("_metadata.file_path"), rf"/{column}=([^/]+)/", 1)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
