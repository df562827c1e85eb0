"""Parallel reads of relational tables over JDBC, including tables keyed by text ids.

Spark's numeric range partitioning (``column``/``lowerBound``/``upperBound``) needs a numeric
column; text ids give none. Instead the read is split by a list of WHERE predicates, one per
task, that together cover every row exactly once: half-open ranges between sorted boundary
values plus a NULL bucket, or buckets of a hash expression evaluated by the database. Tenant
filters are added to every predicate, so they run inside the database.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(value: str) -> str:
    return "'" + str(value).replace("'", "''") + "'"


def range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Predicates for (-inf, b1), [b1, b2), ..., [bk, +inf) and NULL on a text column.

    Boundaries are de-duplicated and sorted; the database compares them with its own collation,
    and since consecutive ranges share their boundary the ranges partition the key space under
    any total order in which the boundaries are ascending. Hex-like ids with boundaries such as
    '1', '2', ..., 'f' sort the same way under every common collation.
    """
    b = sorted(set(boundaries))
    if not b:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {_quote(b[0])}"]
    preds += [f"{column} >= {_quote(lo)} AND {column} < {_quote(hi)}" for lo, hi in zip(b, b[1:])]
    preds += [f"{column} >= {_quote(b[-1])}", f"{column} IS NULL"]
    return preds


def hash_predicates(column: str, buckets: int, bucket_sql: str = "mod(abs(hashtext({col})), {n})") -> list[str]:
    """One predicate per bucket of a database-side hash (PostgreSQL ``hashtext`` by default)."""
    expr = bucket_sql.format(col=column, n=buckets)
    return [f"{expr} = {i}" for i in range(buckets)] + [f"{column} IS NULL"]


def with_filter(predicates: Sequence[str], condition: str | None) -> list[str]:
    """AND a pushed-down condition (e.g. a tenant filter) into every predicate."""
    if not condition:
        return list(predicates)
    return [f"({p}) AND ({condition})" for p in predicates]


def tenant_condition(column: str, tenants: Sequence[str] | None) -> str | None:
    if tenants is None:
        return None
    if not tenants:
        return "1 = 0"
    return f"{column} IN ({', '.join(_quote(t) for t in tenants)})"


def read_jdbc(spark: SparkSession, url: str, table: str, predicates: Sequence[str] | None = None,
              properties: dict | None = None, fetchsize: int = 10000) -> DataFrame:
    """Read a table with one task per predicate (or one task when none are given)."""
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_by_text_key(spark: SparkSession, url: str, table: str, key: str,
                     boundaries: Sequence[str] = tuple("123456789abcdef"), tenants: Sequence[str] | None = None,
                     tenant_column: str = "business_id", properties: dict | None = None) -> DataFrame:
    """Parallel read of a text-keyed table, tenant filter applied in the database."""
    preds = with_filter(range_predicates(key, boundaries), tenant_condition(tenant_column, tenants))
    return read_jdbc(spark, url, table, preds, properties)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               batchsize: int = 10000) -> None:
    """Write rows to a database table in batches, one connection per task."""
    df.write.jdbc(url, table, mode=mode, properties={"batchsize": str(batchsize), **(properties or {})})
