"""Type-2 slowly changing history: merge, current state, time travel, change feed, checks.

A history row is a version of a keyed record, valid over ``[valid_from, valid_to)``;
``valid_to`` NULL marks the open version. All operators are DataFrame plans keyed by the row
key, so they shuffle on that key only; none collects a group or a table to the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinloom.session import ts_literal

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def current(history: DataFrame) -> DataFrame:
    """Open versions (``valid_to`` NULL); repeated rows stay repeated."""
    return history.where(F.col(VALID_TO).isNull())


def as_of(history: DataFrame, moment) -> DataFrame:
    """Versions valid at ``moment``: ``valid_from <= moment < valid_to`` (open-ended when NULL)."""
    t = ts_literal(moment)
    return history.where((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t)))


def changed_by(history: DataFrame, run_ts) -> DataFrame:
    """What the run at ``run_ts`` left open or closed, as it stood then; later runs are undone."""
    t = ts_literal(run_ts)
    return (as_of(history, run_ts).unionByName(history.where(F.col(VALID_TO) == t))
            .withColumn(VALID_TO, F.when(F.col(VALID_TO) <= t, F.col(VALID_TO))).select(*history.columns))


def change_feed(history: DataFrame, t1, t2, columns: Sequence[str]) -> DataFrame:
    """'open' events at ``valid_from`` and 'close' events at ``valid_to`` within ``(t1, t2]``."""
    a, b = ts_literal(t1), ts_literal(t2)
    events = F.array(
        F.struct(F.lit("open").alias("change"), F.col(VALID_FROM).alias("at")),
        F.struct(F.lit("close").alias("change"), F.col(VALID_TO).alias("at")),
    )
    return (history.select(*columns, F.explode(events).alias("_e"))
                   .select(*columns, "_e.change", "_e.at")
                   .where((F.col("at") > a) & (F.col("at") <= b)))


def overlapping_keys(history: DataFrame, key: str, extra: Sequence[str] = ()) -> DataFrame:
    """Keys with two versions whose intervals intersect (identical repeated rows included).

    Sorting each key's versions by ``valid_from`` (then ``valid_to``, NULL last), two intervals
    of a key intersect exactly when some version starts before the latest end seen so far among
    the versions ordered before it. The running maximum is a window over the key, so no pair
    of versions is ever formed. ``extra`` columns report their smallest value per key.
    """
    end = F.coalesce(F.col(VALID_TO), F.lit("9999-12-31 23:59:59").cast("timestamp_ntz"))
    w = Window.partitionBy(key).orderBy(F.col(VALID_FROM), F.col("_end")).rowsBetween(Window.unboundedPreceding, -1)
    marked = history.select(key, *extra, VALID_FROM, end.alias("_end")).withColumn("_prev_end", F.max("_end").over(w))
    # an empty interval [t, t) intersects nothing
    hit = (F.col(VALID_FROM) < F.col("_prev_end")) & (F.col(VALID_FROM) < F.col("_end"))
    flagged = marked.withColumn("_hit", F.coalesce(hit, F.lit(False)))
    out = flagged.groupBy(key).agg(*[F.min(c).alias(c) for c in extra], F.count("*").alias("versions"),
                                   F.bool_or("_hit").alias("_any"))
    return out.where("_any").drop("_any")


def _checked_snapshot(snapshot: DataFrame, key: str) -> DataFrame:
    """The snapshot with a lazy guard that fails the job on a NULL or repeated key.

    The guard is a count over a window partitioned by the key, so it reuses the key shuffle
    that the merge needs anyway, and nothing is written when it fires.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    bad = F.col(key).isNull() | (F.col("_n") > 1)
    return (snapshot.withColumn("_n", n)
                    .where(F.when(bad, F.raise_error(F.lit(f"snapshot has a NULL or repeated {key}"))).otherwise(F.lit(True)))
                    .drop("_n"))


def check_run_time(history: DataFrame, run_ts) -> None:
    """Raise when ``run_ts`` is earlier than a boundary already stored in the history."""
    row = history.agg(F.max(VALID_FROM).alias("f"), F.max(VALID_TO).alias("t")).first()
    t = history.sparkSession.range(1).select(ts_literal(run_ts).alias("t")).first()["t"]
    latest = max([x for x in (row["f"], row["t"]) if x is not None], default=None)
    if latest is not None and t < latest:
        raise ValueError(f"run time {t} is earlier than the latest stored boundary {latest}")


def _ts_sql(value) -> str:
    """A TIMESTAMP_NTZ literal in SQL text."""
    from kinloom.session import to_datetime

    return f"TIMESTAMP_NTZ '{to_datetime(value).strftime('%Y-%m-%d %H:%M:%S.%f')}'"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _classified(history: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str], run_ts,
                in_run: Column | None) -> tuple[DataFrame, DataFrame]:
    """Rows outside the merge, and one full outer join of the run's open rows with the snapshot.

    The join carries, per row: the open row's columns (``o_*``, NULL when the key is new), the
    snapshot row (``s_*``, NULL when the key left), ``_same`` (all tracked columns NULL-safe
    equal), ``_any_same`` (some open row of the key stayed) and ``_first`` (one row per snapshot
    row). The snapshot guard window and the ``_any_same`` window are both partitioned by the key,
    so the snapshot and the open rows are each shuffled once, by key, and the snapshot is
    computed once. Wide projections are SQL expression text, so building the plan costs a few
    calls into the JVM rather than several per column.
    """
    cols = history.columns
    in_run = in_run if in_run is not None else F.lit(True)
    is_open = F.col(VALID_TO).isNull()
    kept = history.where(~(is_open & in_run))
    o = history.where(is_open & in_run).selectExpr(
        f"{_q(key)} AS _key", *[f"{_q(c)} AS {_q('o_' + c)}" for c in cols], "true AS _o")
    s = _checked_snapshot(snapshot, key).selectExpr(
        f"{_q(key)} AS _key", *[f"{_q(c)} AS {_q('s_' + c)}" for c in snapshot.columns], "true AS _s")
    j = o.join(s, "_key", "full_outer")
    same = " AND ".join(["coalesce(_o, false)", "coalesce(_s, false)"] +
                        [f"({_q('o_' + c)} <=> {_q('s_' + c)})" for c in tracked])
    # both windows share one partitioning and ordering, so the joined rows are sorted once
    by_key = "PARTITION BY _key ORDER BY _o ASC NULLS FIRST"
    j = j.selectExpr("*", f"{same} AS _same").selectExpr(
        "*", f"max(CAST(_same AS INT)) OVER ({by_key} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
             " = 1 AS _any_same",
        f"row_number() OVER ({by_key}) = 1 AS _first")
    return kept, j


def merge_parts(history: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str], run_ts,
                in_run: Column | None = None, invalidate_hard_deletes: bool = True) -> dict[str, DataFrame]:
    """The pieces of one SCD2 merge, all lazy.

    * ``kept``: closed rows and rows outside the run (``in_run`` FALSE), unchanged
    * ``revised``: every open row of the run, closed at run_ts unless the snapshot holds its key
      with equal tracked values (a key that left stays open when ``invalidate_hard_deletes`` is False)
    * ``closed_deleted``: open rows whose key left the snapshot, closed at run_ts
    * ``opened``: snapshot rows for which no open row stayed open, valid from run_ts
    * ``merged_open``: ``revised`` and ``opened`` from a single projection of the join

    Repeated open rows are each treated alike. Tracked columns compare NULL-equal-to-NULL.
    """
    t = _ts_sql(run_ts)
    cols = history.columns
    kept, j = _classified(history, snapshot, key, tracked, run_ts, in_run)
    stays = "_same" if invalidate_hard_deletes else "(_same OR _s IS NULL)"
    o_exprs = [(f"CASE WHEN {stays} THEN {_q('o_' + c)} ELSE {t} END" if c == VALID_TO else _q("o_" + c), c)
               for c in cols]
    s_exprs = [(t if c == VALID_FROM else ("CAST(NULL AS TIMESTAMP_NTZ)" if c == VALID_TO else _q("s_" + c)), c)
               for c in cols]
    new_version = "coalesce(_s, false) AND _first AND NOT _any_same"
    revised = j.where("_o").selectExpr(*[f"{e} AS {_q(c)}" for e, c in o_exprs])
    closed_deleted = j.where("_o AND _s IS NULL").selectExpr(
        *[f"{t if c == VALID_TO else _q('o_' + c)} AS {_q(c)}" for c in cols])
    opened = j.where(new_version).selectExpr(*[f"{e} AS {_q(c)}" for e, c in s_exprs])

    def struct(exprs):
        return "named_struct(" + ", ".join(f"'{c}', {e}" for e, c in exprs) + ")"

    rows = (f"filter(array(CASE WHEN coalesce(_o, false) THEN {struct(o_exprs)} END, "
            f"CASE WHEN {new_version} THEN {struct(s_exprs)} END), e -> e IS NOT NULL)")
    merged_open = j.selectExpr(f"explode({rows}) AS _r").selectExpr("_r.*")
    return {"kept": kept, "revised": revised, "closed_deleted": closed_deleted, "opened": opened,
            "merged_open": merged_open}


def merge(history: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str], run_ts,
          in_run: Column | None = None, invalidate_hard_deletes: bool = True,
          check_time: bool = True) -> DataFrame:
    """Fold one snapshot into the history; one row per version.

    Closed rows and rows outside the run stay unchanged; an open row stays open when the
    snapshot holds its key with equal tracked values and is closed at ``run_ts`` otherwise;
    every snapshot row that no open row matched opens at ``run_ts``. The job fails without
    output on a NULL or repeated snapshot key, and ``run_ts`` may not precede a stored boundary.
    Merging the same snapshot again changes nothing.

    The run's open rows and the snapshot meet in one full outer join on the key, and a single
    projection of it yields both the revised open rows and the new versions.
    """
    if check_time:
        check_run_time(history, run_ts)
    p = merge_parts(history, snapshot, key, tracked, run_ts, in_run, invalidate_hard_deletes)
    return p["kept"].unionByName(p["merged_open"])


def restate(history: DataFrame, since, in_run: Column | None = None) -> DataFrame:
    """Discard versions opened since ``since`` and reopen those closed since then.

    Rows outside the run are unchanged. ``since`` None empties the run's part of the history.
    """
    in_run = in_run if in_run is not None else F.lit(True)
    if since is None:
        return history.where(~in_run)
    t = ts_literal(since)
    keep = ~in_run | (F.col(VALID_FROM) < t)
    reopened = F.when(in_run & (F.col(VALID_TO) >= t), F.lit(None).cast("timestamp_ntz")).otherwise(F.col(VALID_TO))
    return history.where(keep).withColumn(VALID_TO, reopened).select(*history.columns)


def without_overlaps(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """At most one version per key at any time.

    Empty and negative intervals go. Of versions of a key with one ``valid_from`` the one that ends first
    stays (an open one only if there is no other), and a version that outlasts the start of the next ends there.
    """
    start, end = F.col(VALID_FROM), F.col(VALID_TO)
    same_start = Window.partitionBy(*keys, VALID_FROM).orderBy(end.asc_nulls_last(), F.xxhash64(*history.columns))
    in_time = Window.partitionBy(*keys).orderBy(VALID_FROM)
    return (history.where(end.isNull() | (end > start))
            .withColumn("_n", F.row_number().over(same_start)).where("_n = 1")
            .withColumn(VALID_TO, F.least(end, F.lead(VALID_FROM).over(in_time)))  # least() skips NULLs
            .select(*history.columns))


def altered_versions(earlier: DataFrame, later: DataFrame, taken_at) -> DataFrame:
    """Rows that ``earlier``, stored after the run at ``taken_at``, and ``later`` do not agree on.

    Runs only close open versions and add new ones, so ``later`` without what happened after
    ``taken_at`` must equal ``earlier``. Each distinct row held a different number of times comes with both
    numbers, ``earlier_copies`` and ``expected_copies``.
    """
    t, columns = ts_literal(taken_at), earlier.columns
    expected = later.where(F.col(VALID_FROM) <= t).withColumn(VALID_TO, F.when(F.col(VALID_TO) <= t, F.col(VALID_TO)))
    both = earlier.withColumn("_earlier", F.lit(True)).unionByName(expected.select(columns).withColumn("_earlier", F.lit(False)))
    return (both.groupBy(*columns).agg(F.count_if("_earlier").alias("earlier_copies"), F.count_if(~F.col("_earlier")).alias("expected_copies"))
            .where("earlier_copies <> expected_copies"))


def align_schema(history: DataFrame, target_columns: Sequence[tuple[str, str]]) -> tuple[DataFrame, list[str]]:
    """Bring a stored history to a new column list, returning warnings for destructive changes.

    Added columns read as NULL; dropped columns are removed with a warning; a retyped column is
    converted with ``try_cast`` (values that do not convert become NULL) with a warning.
    """
    have = dict(history.dtypes)
    warnings, cols = [], []
    for name, dtype in target_columns:
        if name not in have:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif have[name] != dtype:
            warnings.append(f"column {name} changes type {have[name]} -> {dtype}")
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.col(name))
    names = {n for n, _ in target_columns}
    for name in history.columns:
        if name not in names:
            warnings.append(f"column {name} is dropped")
    return history.select(*cols), warnings
