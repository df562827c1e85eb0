"""Connected components by alternating large-star and small-star steps.

Both steps only re-point edges at smaller neighbours, so the edge table never grows, and the
number of rounds grows with the logarithm of the longest path instead of with its length. Each
round is written to the session's checkpoint folder: the lineage stays one round long, and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.session import delete_scratch, scratch_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges have u > v)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an undirected edge table.

    ``component`` is the smallest node id reachable. Edges with a NULL end are ignored; a node
    whose only edge is a loop is its own component. The result is read from the checkpoint folder.
    """
    spark = edges.sparkSession
    root = scratch_path(spark, "components")
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    current = ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    current.write.parquet(f"{root}/edges")
    every = spark.read.parquet(f"{root}/edges")
    current, seen, turn = every.where("u > v"), None, 0
    while True:
        path = f"{root}/turn={turn}"
        _small_star(_large_star(current)).write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u))")).first()
        if turn:
            delete_scratch(spark, f"{root}/turn={turn - 1}")
        if state == seen:
            break
        seen, turn = state, turn + 1
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    loops = every.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots).union(loops)
            .groupBy("node").agg(F.min("component").alias("component")))


def connected_components(edges: DataFrame, left: str, right: str) -> dict[str, DataFrame]:
    """Label each node of a bipartite edge table with the smallest ``left`` id of its component.

    Returns {"left": (left, group_id), "right": (right, group_id)}. Every right node links its
    left neighbours to the smallest of them, so only left nodes take part in the rounds.
    """
    pairs = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull())
    least = pairs.groupBy(right).agg(F.min(left).alias("_least"))
    labels = components(pairs.join(least, right), left, "_least")
    return {
        "left": labels.select(F.col("node").alias(left), F.col("component").alias("group_id")),
        "right": least.join(labels, F.col("_least") == F.col("node")).select(right, F.col("component").alias("group_id")),
    }
