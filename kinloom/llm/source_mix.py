"""Mix documents of overlapping sources to target numbers of words.

A document may belong to several sources. Documents with the same set of sources form a pattern, and
only one row per pattern (its number of words) reaches the planning step. There a min-cost flow routes
the patterns' words to the sources' targets. Each further repetition of a pattern costs more than the
one before, so fresh text is used first and repetitions are spread. Documents are then chosen on the
cluster in an order that depends on a seed only: each one that still fits is taken, until none fits.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinloom.llm.words import WORD
from kinloom.session import written

# Documents are summed by the first 12 bits of their place in the order; so many are then looked at one by one.
SHIFT, NEAR = 52, 4096
_LAST = (1 << 63) - 1
_RULES = "array<struct<turn: bigint, size: bigint, row: bigint, most: bigint>>"


def word_count(text: str | Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: int = 3) -> dict[str | None, float]:
    """Share the words of all sources by weight, none above ``most`` times its own size.

    What a capped source cannot take is shared again among the others by weight.
    """
    open_, left, targets = {s for s, n in sizes.items() if n > 0}, float(sum(sizes.values())), dict.fromkeys(sizes, 0.0)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def route(patterns: Mapping[tuple, int], targets: Mapping[str | None, float], most: int = 3) -> dict[tuple, dict]:
    """Words each pattern gives to each source: a min-cost flow with convex costs of repetition.

    Words go along the cheapest augmenting path until every target is met or no source can get more.
    The k-th use of a pattern's words costs k.
    """
    flow = {p: {s: 0 for s in p} for p in patterns}
    need = {s: round(t) for s, t in targets.items()}
    holders: dict = {}
    for p in patterns:
        for s in p:
            holders.setdefault(s, []).append(p)
    while True:
        used = {p: sum(flow[p].values()) for p in patterns}
        via = {s: None for s, n in need.items() if n > 0 and s in holders}
        changed = set(via)
        while changed:  # shortest paths from sources in need over exchanges between patterns
            step, changed = changed, set()
            for s in step:
                for p in holders[s]:
                    for other, words in flow[p].items():
                        if words > 0 and other not in via:
                            via[other] = (s, p)
                            changed.add(other)
        ends = [(used[p] // size + 1, str(p), p, s) for s in via for p in holders[s]
                if (size := patterns[p]) and used[p] < most * size]
        if not ends:
            return flow
        _, _, p, s = min(ends, key=lambda e: (e[0], e[1], str(e[3])))
        path, room, at = [(p, s)], patterns[p] - used[p] % patterns[p], s
        while via[at] is not None:
            before, through = via[at]
            room = min(room, flow[through][at])
            path.append((through, before, at))
            at = before
        room = min(room, need[at])
        for p, gains, *loses in path:
            flow[p][gains] += room
            for s in loses:
                flow[p][s] -= room
        need[at] -= room


def fill(sizes: np.ndarray, gap: int) -> tuple[list[tuple[int, int]], int]:
    """Take in order each size that still fits into ``gap``: ([(last place, largest size taken up to there)], gap left)."""
    rules, at = [], 0
    while len(fit := at + np.flatnonzero(sizes[at:] <= gap)):
        total = np.cumsum(sizes[fit])
        n = int(np.searchsorted(total, gap, side="right")) - 1
        at = int(fit[n]) + 1
        rules.append((at - 1, gap))
        gap -= int(total[n])
    return rules, gap


def _choose(rows: DataFrame, wanted: Mapping[str, int]) -> dict[str, list[tuple]]:
    """Rules (turn, size, row, most) by pattern: documents up to that place are taken if they have ``most`` words or fewer.

    Documents are taken in order of (turn, size, row) while they fit into the pattern's wanted words; longer ones are passed over.
    """
    spark, rules = rows.sparkSession, {p: [] for p in wanted}
    state = [(p, n, -(1 << 63 - SHIFT)) for p, n in wanted.items() if n > 0]
    rows = rows.select("pattern", "turn", "size", "row", F.shiftright("turn", SHIFT).alias("bucket")).where("size > 0")
    ahead = Window.partitionBy("pattern").orderBy("bucket")

    def near(table: pa.Table) -> pa.Table:
        table = table.sort_by([("turn", "ascending"), ("size", "ascending"), ("row", "ascending")])
        found, left = fill(table.column("size").to_numpy(), table.column("gap")[0].as_py())
        places = table.take(pa.array([at for at, _ in found], pa.int64())).select(["pattern", "turn", "size", "row"])
        return places.append_column("most", pa.array([most for _, most in found], pa.int64())).append_column(
            "left", pa.array([left] * len(found), pa.int64()))

    while state:
        # One row per pattern, as in the plan.
        open_ = F.broadcast(spark.createDataFrame(state, "pattern string, gap long, first long"))
        sums = (rows.join(open_, "pattern").where("size <= gap and bucket >= first").groupBy("pattern", "gap", "bucket")
                .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
                .withColumn("total", F.sum("words").over(ahead)).withColumn("over", F.col("total") > F.col("gap"))
                .withColumn("seen", F.sum(F.when(F.col("over"), F.col("n")).otherwise(0)).over(ahead) - F.col("n")))
        spans, state = [], []
        for r in sums.groupBy("pattern", "gap").agg(
                F.max(F.when(~F.col("over"), F.col("total"))).alias("before"), F.min(F.when(F.col("over"), F.col("bucket"))).alias("first"),
                F.max(F.when(F.col("over") & (F.col("seen") < NEAR), F.col("bucket"))).alias("last")).collect():
            if r.before:
                rules[r.pattern].append((_LAST if r.first is None else (r.first << SHIFT) - 1, _LAST, _LAST, r.gap))
            if r.first is not None:
                spans.append((r.pattern, r.gap - (r.before or 0), r.first, r.last))
        if spans:
            within = F.broadcast(spark.createDataFrame(spans, "pattern string, gap long, first long, last long"))
            left = {p: gap for p, gap, *_ in spans}
            for r in (rows.join(within, "pattern").where("size <= gap and bucket between first and last").select("pattern", "turn", "size", "row", "gap")
                      .groupBy("pattern").applyInArrow(near, "pattern string, turn long, size long, row long, most long, left long").collect()):
                rules[r.pattern].append((r.turn, r["size"], r.row, r.most))
                left[r.pattern] = r.left
            state = [(p, left[p], last + 1) for p, _, _, last in spans if left[p] > 0]
    return rules


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None, id_column: str = "doc_id",
                text_column: str = "text", sources: str | Column = "source", seed: int = 0, most: int = 3, whole: bool = False) -> DataFrame:
    """(id, size, sources, source_size, target, taken) for each row of ``documents``.

    ``sources`` is one source or an array of sources; NULL is a source of its own, last in order, and an
    array without elements counts as the NULL source. Without ``weights``, sources weigh 1, 2, 3,
    repeating, by code point. ``taken`` is the number of words that the mix takes from the document,
    whole copies only and ``most`` copies at most; texts without words give 0. ``source_size``
    and ``target`` are those of the document's first source. No document that is left out would still fit
    into the words its sources lack. Equal input and seed give equal output.
    With ``whole``, the input row comes along in the column ``document``, also where ids are NULL or repeated.
    """
    where = F.col(sources) if isinstance(sources, str) else sources
    kind = documents.select(where.alias("s")).schema["s"].dataType.typeName()
    where = where if kind == "array" else F.array(where.cast("string"))
    where = F.when(F.size(where) > 0, F.sort_array(F.array_distinct(where), asc=True)).otherwise(F.array(F.lit(None).cast("string")))
    rows = written(documents.select(
        F.col(id_column).alias("id"), word_count(text_column).alias("size"), F.to_json(where).alias("pattern"),
        F.xxhash64(F.col(id_column), F.lit(seed)).alias("turn"), F.monotonically_increasing_id().alias("row"),
        *([F.struct("*").alias("document")] if whole else [])), "sizes")

    found = {tuple(json.loads(r.pattern)): r for r in rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    patterns, stored = {p: r["size"] for p, r in found.items()}, {p: r.pattern for p, r in found.items()}
    sizes: dict = {}
    for names, size in patterns.items():
        for s in names:
            sizes[s] = sizes.get(s, 0) + size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: 1 + i % 3 for i, s in enumerate(order)}
    targets = capped_targets(sizes, weights, most)
    flow = route(patterns, targets, most)
    first = {p: min(p, key=lambda s: (s is None, s or "")) for p in patterns}
    share = {p: divmod(sum(flow[p].values()), max(1, patterns[p])) for p in patterns}
    rules = _choose(rows, {stored[p]: more for p, (_, more) in share.items()})
    plan = [(stored[p], sizes[first[p]], float(targets[first[p]]), share[p][0], rules[stored[p]]) for p in patterns]
    # One row per pattern, which the driver holds already, so sending it to every task is safe.
    plan = F.broadcast(documents.sparkSession.createDataFrame(plan, f"pattern string, source_size long, target double, copies long, rules {_RULES}"))
    place = F.struct("turn", "size", "row")
    extra = F.exists("rules", lambda r: (place <= F.struct(r.turn, r["size"], r.row)) & (F.col("size") <= r.most))
    return rows.join(plan, "pattern").select(
        F.col("id").alias(id_column), "size", F.col("pattern").alias("sources"), "source_size", "target",
        (F.col("size") * (F.col("copies") + extra.cast("long"))).alias("taken"), *(["document"] if whole else []))
