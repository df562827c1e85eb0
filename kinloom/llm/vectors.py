"""Which rows of a vector table can take part in computations on whole vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector) of the rows whose vector is complete.

    Left out are vectors that are NULL or empty, hold NULL, NaN or infinite entries, or have another length than
    most of the complete ones (of equally frequent lengths the greatest counts). Repeated rows stay repeated.
    """
    infinite = F.lit(float("inf"))
    found = rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(
        (F.size("vector") > 0) & ~F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == infinite)))
    usual = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("vector") == (usual["length"] if usual else 0))
