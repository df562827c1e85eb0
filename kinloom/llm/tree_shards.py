"""Shards of near-equal size whose documents resemble each other, by a k-d tree over metadata.

Starting with all documents, the tree splits a cell along the metadata dimension in which it is widest, at
the weighted quantile that gives both sides the bytes of their shards. The quantile comes from
histograms that are summed on the cluster and narrowed until the cut is exact enough; only the cuts, one per
shard, reach the driver. Equal texts stay together unless their bytes alone would unbalance the shards.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinloom.session import written

OVERHEAD = 16  # bytes that a record takes beside its text
SCALE = 1 << 24
RADIX = 1 << 12
ONE_TEXT = 1 << 15  # keys of one text, which differ in the document's hash only
BLOCK_ROWS = 20_000


def _ordinal(column: str, kind: str) -> Column:
    """A metadata value as a number; texts by their first six bytes, NULL lowest."""
    if kind == "string":
        number = F.conv(F.hex(F.rpad(F.substring(F.col(column).cast("binary"), 1, 6), 6, F.lit(b"\0"))), 16, 10).cast("double")
    else:
        number = F.col(column).cast("double")
    return F.coalesce(number, F.lit(-1.0))


def _cells(spark: SparkSession, rows: list[tuple], names: str) -> DataFrame:
    """A broadcast table of whole numbers with one row per cell (there are fewer cells than shards)."""
    fields = ", ".join(f"{n} bigint" for n in names.split())
    values = F.from_json(F.lit(json.dumps([dict(zip(names.split(), r, strict=True)) for r in rows])), f"array<struct<{fields}>>")
    return F.broadcast(spark.range(1).select(F.inline(values)))


def _cuts(keyed: DataFrame, wanted: dict[int, int], slack: int) -> dict[int, int]:
    """For each cell of (cell, key, size), the key below which the bytes come closest to ``wanted``."""
    # Keys have 63 bits: four rounds narrow them to one text, a fifth and sixth to one document.
    state, cuts, shift = {c: (0, 0) for c in wanted}, {}, 51
    while state:
        cells = _cells(keyed.sparkSession, [(c, *v, wanted[c]) for c, v in state.items()], "cell low before wanted")
        step = F.shiftright(F.col("key") - F.col("low"), shift)
        sums = keyed.join(cells, "cell").where(F.col("key") >= F.col("low")).withColumn("step", step).where(F.col("step") < RADIX)
        sums = sums.groupBy("cell", "step", "before", "wanted").agg(F.sum("size").alias("bytes"))
        order = Window.partitionBy("cell").orderBy("step")
        sums = sums.withColumn("upto", F.sum("bytes").over(order) + F.col("before")).withColumn("next", F.lead("step").over(order))
        reached = sums.where("upto >= wanted or next is null").groupBy("cell").agg(F.min(F.struct("step", "upto", "bytes")).alias("r"))
        for cell, (step, upto, size) in reached.collect():
            start = state[cell][0] + (step << shift)
            if size <= slack or not shift:
                cuts[cell] = start if 2 * wanted[cell] <= 2 * upto - size else start + (1 << shift)
                del state[cell]
            else:
                state[cell] = (start, upto - size)
        shift = max(0, shift - 12)
    return cuts


def shard_by_tree(documents: DataFrame, dimensions: list[str], id_column: str = "doc_id", text_column: str = "text",
                  shards: int | None = None, target_bytes: int = 256 << 20) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for each row of ``documents``.

    ``size`` is the text's UTF-8 bytes (none for NULL) plus OVERHEAD. Shards are numbered from 0; without
    ``shards``, there are as many as give ``target_bytes`` each. ``slot`` numbers a shard's documents
    without gaps. Few or very long documents leave the shards less even; some may then be empty.
    """
    kinds = dict(documents.dtypes)
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    spark = documents.sparkSession
    rows = written(documents.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *[_ordinal(c, kinds[c]).alias(f"x_{i}") for i, c in enumerate(dimensions)]), "shard-rows")
    every = [f"x_{i}" for i in range(len(dimensions))]
    total = rows.agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), *[f(x).alias(f"{f.__name__}{x}") for x in every for f in (F.min, F.max)]).first()
    shards = shards or max(1, -(-(total.bytes or 0) // target_bytes))
    place = lambda x: F.least(F.lit(SCALE - 1), F.floor((F.col(x) - (total[f"min{x}"] or 0.0)) / ((total[f"max{x}"] or 0.0) - (total[f"min{x}"] or 0.0) or 1.0) * (SCALE - 1))).cast("long")
    # Order along a dimension: position (24 bits), then text (24 bits), then document (15 bits).
    tie = F.shiftleft(F.shiftright("text_crc32", 8), 15) + F.pmod(F.xxhash64("id"), F.lit(ONE_TEXT))
    rows = rows.withColumns({x: place(x) for x in every}).withColumn("tie", tie)

    placed = rows.withColumn("cell", F.lit(0).cast("long"))
    open_ = {0: shards} if total.n and shards > 1 else {}  # first shard of a cell: its number of shards
    while open_:
        spread = placed.where(F.col("cell").isin(*open_)).groupBy("cell").agg(
            F.sum("size").alias("bytes"), *[(F.max(x) - F.min(x)).alias(x) for x in every]).collect()
        widest = {r.cell: max(range(len(every)), key=lambda i: (r[every[i]], -i)) for r in spread}
        wanted = {r.cell: r.bytes * (open_[r.cell] // 2) // open_[r.cell] for r in spread}
        chosen = _cells(spark, list(widest.items()), "cell dimension")
        key = F.shiftleft(F.get(F.array(*every), F.col("dimension").cast("int")), 39) + F.col("tie")
        keyed = placed.join(chosen, "cell", "left").withColumn("key", key)
        cuts = _cuts(keyed.select("cell", "key", "size"), wanted, total.bytes // shards // 200)
        splits = _cells(spark, [(c, cut, c + open_[c] // 2) for c, cut in cuts.items()], "cell cut right")
        placed = written(keyed.join(splits, "cell", "left").withColumn(
            "cell", F.when(F.col("key") >= F.col("cut"), F.col("right")).otherwise(F.col("cell"))).select(placed.columns), "cells")
        open_ = {c: n for first in cuts for c, n in ((first, open_[first] // 2), (first + open_[first] // 2, -(-open_[first] // 2))) if n > 1}

    blocks = max(16, total.n // shards // BLOCK_ROWS)
    placed = placed.select("id", "size", "text_crc32", F.col("cell").cast("int").alias("shard"),
                         F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"))
    before = written(placed.groupBy("shard", "block").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")).drop("count"), "slots")
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id"))
    return placed.withColumn("slot", inside).join(before, ["shard", "block"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("slot") - 1 + F.col("before")).alias("slot"))
