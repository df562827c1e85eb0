"""Keyed record linkage: pairs of left and right records that satisfy any of several rules.

Every rule is turned into equality keys, so linking is one equi-join on
``(tenant..., kind, key)`` instead of a comparison of every pair:

* ``ExactRule``: any of several left columns equals a right column (both non-empty).
* ``SuffixRule``: one digit string ends with the other, with a trunk-prefix allowance; exact
  via suffix keys (see ``SuffixRule``).

Each side is exploded into ``(kind, key)`` rows. Most of a record's keys are found on its own side only, so short
hashes of all keys are compared first, and only rows whose hash both sides have are joined. Rows carry all such keys of
their record, which tells where a pair was found before and which rules it satisfies. Every joined key is a true match, so
no candidate is ever filtered out afterwards, and no pair is capped or sampled. A key shared by
very many records on both sides (a dummy number in the largest tenant) produces exactly its true
matches; ``join_split`` spreads them over many tasks.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinloom.functions.text import non_empty, suffixes
from kinloom.session import written

_KIND = "_kind"
_KEY = "_key"
_KEYS = "_keys"
TILE = 2048  # rows a side of a heavy key that one task pairs

_KEY_TYPE = f"array<struct<{_KIND}:string,{_KEY}:string>>"


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _entry(kind_sql: str, key_sql: str) -> str:
    return f"named_struct('{_KIND}', {kind_sql}, '{_KEY}', {key_sql})"


@dataclass(frozen=True)
class ExactRule:
    """Holds when the right value is non-empty and equals one of the left values.

    ``left`` items are column names or SQL expressions over the left table's columns
    (e.g. a concatenated full name).
    """

    name: str
    left: Sequence[str]
    right: str

    def left_keys(self) -> list[str]:
        vals = ", ".join(_ident(c) if c.isidentifier() else f"({c})" for c in self.left)
        return [f"transform(array_distinct(filter(array({vals}), v -> coalesce(v != '', false))), "
                f"v -> {_entry(_q(self.name), 'v')})"]

    def right_keys(self) -> list[str]:
        v = _ident(self.right)
        return [f"filter(array({_entry(_q(self.name), v)}), e -> coalesce(e.{_KEY} != '', false))"]

    def kinds(self) -> list[str]:
        return [self.name]


@dataclass(frozen=True)
class SuffixRule:
    """Digit-suffix match between a left number ``c`` and a right number ``l``.

    Both must have at least ``min_len`` digits. The rule holds when ``l`` ends with ``c``, or
    ``c`` ends with ``l``, or ``c`` starts with ``trunk`` and (``l`` ends with ``c[1:]`` or ``c``
    ends with ``l[1:]``). With ``z`` = "c starts with trunk", this is exactly

        (c[1:] if z else c) is a suffix of l      (arm a)
        (l[1:] if z else l) is a suffix of c      (arm b)

    because ``c[1:]`` is a suffix of ``c``. Arm a joins the left key to every suffix of ``l``;
    arm b joins every suffix of ``c`` (tagged with ``z``) to ``l[1:]`` or ``l``. Suffixes shorter
    than ``min_len - 1`` can never match and are not generated.
    """

    name: str
    left: str
    right: str
    min_len: int = 5
    trunk: str | None = "04"

    def _shortest(self) -> int:
        return self.min_len - 1 if self.trunk else self.min_len

    def _suffixes(self, v: str, kind_sql: str) -> str:
        n = self._shortest()
        seq = f"sequence(1, greatest(length({v}) - {n - 1}, 1))"
        return (f"filter(transform({seq}, i -> {_entry(kind_sql, f'substring({v}, i)')}), "
                f"e -> coalesce(length({v}) >= {self.min_len}, false))")

    def left_keys(self) -> list[str]:
        c = _ident(self.left)
        z = f"coalesce(startswith({c}, {_q(self.trunk)}), false)" if self.trunk else "false"
        arm_a = (f"filter(array({_entry(_q(self.name + ':a'), f'CASE WHEN {z} THEN substring({c}, 2) ELSE {c} END')}), "
                 f"e -> coalesce(length({c}) >= {self.min_len}, false))")
        kind_b = f"CASE WHEN {z} THEN {_q(self.name + ':b1')} ELSE {_q(self.name + ':b0')} END"
        return [arm_a, self._suffixes(c, kind_b)]

    def right_keys(self) -> list[str]:
        v = _ident(self.right)
        b = [_entry(_q(self.name + ":b0"), v)]
        if self.trunk:
            b.append(_entry(_q(self.name + ":b1"), f"substring({v}, 2)"))
        arm_b = f"filter(array({', '.join(b)}), e -> coalesce(length({v}) >= {self.min_len}, false))"
        return [self._suffixes(v, _q(self.name + ":a")), arm_b]

    def kinds(self) -> list[str]:
        return [f"{self.name}:a", f"{self.name}:b0", f"{self.name}:b1"]


def as_column(c) -> Column:
    """A column name, Column or zero-argument callable as a Column."""
    if isinstance(c, str):
        return F.col(c)
    if callable(c) and not isinstance(c, Column):
        return c()
    return c


def suffix_match(c: Column, l: Column, min_len: int = 5, trunk: str | None = "04") -> Column:
    """The suffix rule evaluated directly on two digit columns; FALSE (never NULL) on NULLs.

    Used to check keyed linking against the plain definition and to flag carried pairs.
    """
    both = (F.length(c) >= min_len) & (F.length(l) >= min_len)
    cond = l.endswith(c) | c.endswith(l)
    if trunk:
        cond = cond | (c.startswith(trunk) & (l.endswith(F.substring(c, 2, 1 << 30))
                                              | c.endswith(F.substring(l, 2, 1 << 30))))
    return F.coalesce(both & cond, F.lit(False))


def explode_keys(df: DataFrame, by: Sequence[str], id_col: str, rules, side: str,
                 payload: Sequence[str] = ()) -> DataFrame:
    """One row per (tenant..., id, kind, key) over all rules of one side.

    The keys are one SQL expression (array of structs) per side, exploded once.
    """
    arrays = []
    for rule in rules:
        arrays.extend(rule.left_keys() if side == "left" else rule.right_keys())
    keys = f"concat({', '.join(arrays)})" if len(arrays) > 1 else arrays[0]
    return (df.select(*by, id_col, *payload, F.explode(F.expr(keys)).alias("_k"))
              .select(*by, id_col, *payload, F.col(f"_k.{_KIND}").alias(_KIND), F.col(f"_k.{_KEY}").alias(_KEY))
              .where(F.col(_KEY).isNotNull()))


def _shared_codes(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """The (_record, _code) rows of each side whose code the other side has too, written to scratch folders."""
    mine = written(left.join(right.select("_code").distinct(), "_code", "left_semi").select("_record", "_code"), "shared-keys")
    return [mine, written(right.join(mine.select("_code").distinct(), "_code", "left_semi").select("_record", "_code"), "shared-keys")]


def join_split(left: DataFrame, right: DataFrame, on: Sequence[str], tile: int = TILE, code: Column | None = None,
               codes: Sequence[DataFrame] | None = None) -> DataFrame:
    """Inner equi-join that spreads the pairs of a heavy key over many tasks.

    A number that thousands of records share makes little input but millions of pairs, which Spark's
    own skew handling, measured in input bytes, does not see. Keys are counted on both sides first. One
    with more than ``tile * tile`` pairs becomes a grid of cells of about ``tile`` rows a side, and each of
    its rows goes to the cells of its grid line, so no pair is lost or doubled. The list of heavy keys is
    shorter than the number of output pairs divided by ``tile * tile``.

    Keys are counted by a hash of theirs, ``code``. If the hashes of both sides' rows are stored already, ``codes`` passes them.
    """
    on, spark = list(on), left.sparkSession
    code = (F.xxhash64(*on) if code is None else code).alias("_code")
    mine, theirs = codes or (left.select(code), right.select(code))
    both = mine.select("_code", F.lit(1).alias("_is_left")).unionByName(theirs.select("_code", F.lit(0).alias("_is_left")))
    counts = both.groupBy("_code").agg(F.sum("_is_left").alias("_n"), F.count("*").alias("_all")).withColumn("_m", F.col("_all") - F.col("_n"))
    heavy = (counts.where(F.col("_n").cast("double") * F.col("_m") > tile * tile)
             .select("_code", *(F.ceil(F.col(c) / tile).cast("int").alias(c) for c in ("_n", "_m"))).collect())
    if not heavy:
        return left.join(right, on)
    grid = F.broadcast(spark.createDataFrame(heavy, "_code long, _n int, _m int"))
    light = left.join(grid, code == F.col("_code"), "left_anti").join(right, on)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def cells(side: DataFrame, mine: str, others: str) -> DataFrame:
        line = F.pmod(F.xxhash64(F.lit("line"), *side.columns), F.col(mine)).cast("int").alias(f"_at{mine}")
        lines = F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(f"_at{others}")
        return (side.join(grid, code == F.col("_code")).select(*side.columns, line, others)
                .select(*side.columns, f"_at{mine}", lines).repartition(tasks, *on, "_at_n", "_at_m"))

    split = cells(left, "_n", "_m").join(cells(right, "_m", "_n"), [*on, "_at_n", "_at_m"])
    return light.unionByName(split.drop("_at_n", "_at_m"))


@dataclass
class SharedKeys:
    """The keys of both sides that the other side has too, one row per record and key."""

    left: DataFrame
    right: DataFrame
    on: list[str]
    code: Column
    codes: list[DataFrame]


def shared_keys(left: DataFrame, right: DataFrame, rules, by: Sequence[str], left_id: str, right_id: str,
                left_payload: Sequence[str] = (), right_payload: Sequence[str] = ()) -> SharedKeys:
    """Rows (by..., id, payload..., kind, key) of each side that some record of the other side matches.

    Keys are compared by hashes when this is called. They are never stored, because they hold contact details; nor is the
    salt of their hashes, so these cannot be traced back. A few rows may match nothing, so a join on ``on`` must follow.
    """
    by = list(by)
    # Kinds of different rules that compare alike share their hashes. A hash that unequal keys share only keeps a row that joins nothing.
    code = F.xxhash64(F.lit(secrets.randbits(62)), *by, F.substring_index(_KIND, ":", -1), _KEY).bitwiseAND(F.lit((1 << 40) - 1))
    sides = [(left, left_id, "left", left_payload), (right, right_id, "right", right_payload)]

    def hashed(rows: DataFrame, record: str, side: str, _) -> DataFrame:
        keys = explode_keys(rows.dropna(subset=by), by, record, rules, side)
        return keys.select(F.xxhash64(*by, record).alias("_record"), code.alias("_code"))

    def keyed(rows: DataFrame, record: str, side: str, payload: Sequence[str], shared: DataFrame) -> DataFrame:
        found = shared.groupBy("_record").agg(F.collect_set("_code").alias("_codes"))
        rows = rows.withColumn("_record", F.xxhash64(*by, record)).join(found, "_record")
        return explode_keys(rows, by, record, rules, side, [*payload, "_codes"]).where(F.array_contains("_codes", code)).drop("_codes")

    shared = _shared_codes(*(hashed(*side) for side in sides))
    lk, rk = (keyed(*side, codes) for side, codes in zip(sides, shared, strict=True))
    return SharedKeys(lk, rk, [*by, _KIND, _KEY], code, shared)


def _whole_records(keys: DataFrame, by: Sequence[str], record: str, payload: Sequence[str], name: str) -> DataFrame:
    """One row per record and key, each with all keys of the record in the array ``name``; repeated records become one."""
    every = F.collect_set(F.struct(_KIND, _KEY)).alias(name)
    records = keys.groupBy(*by, record).agg(every, *[F.any_value(c).alias(c) for c in payload])
    return records.select("*", F.inline(name))


def _first_of(left: DataFrame, right: DataFrame, on: Sequence[str], by: Sequence[str], left_id: str, right_id: str, order: str,
              left_payload: Sequence[str] = (), right_payload: Sequence[str] = ()) -> DataFrame:
    """Per left record, in ``_first``, its right record of the smallest ``order``: the first of each key, then the first over keys."""
    first = F.min(F.struct(F.col(order).isNull().alias("_late"), order, right_id, *right_payload))
    return (left.join(right.groupBy(*on).agg(first.alias("_first")), on)
            .groupBy(*by, left_id).agg(F.min("_first").alias("_first"), *[F.any_value(c).alias(c) for c in left_payload]))


def link(left: DataFrame, right: DataFrame, rules, by: Sequence[str] = ("business_id",),
         left_id: str = "contact_id", right_id: str = "lead_id",
         right_payload: Sequence[str] = (), left_payload: Sequence[str] = (), tile: int = TILE,
         first: tuple[str, str] | None = None) -> DataFrame:
    """Pairs (by..., left_id, right_id) satisfying at least one rule, one boolean per rule.

    Flags are TRUE when their rule holds and FALSE otherwise, never NULL. ``left_payload`` and ``right_payload``
    columns (constant per record) are carried to the output without another join.
    Rows of different ``by`` values never pair. Keys are compared and counted by hashes when this is called.
    ``first`` = (flag, order) adds the flag that ``first_by`` would give: ``order`` is a column of ``right_payload``.

    Each row that is joined knows all keys of its record. So a pair that shares several keys is kept at the smallest of them
    only, with the flags of all, and pairs, of which there may be far more than records, are never shuffled.
    """
    by = list(by)
    keys = shared_keys(left, right, rules, by, left_id, right_id, left_payload, right_payload)
    lk = _whole_records(keys.left, by, left_id, left_payload, "_left_keys")
    rk = _whole_records(keys.right, by, right_id, right_payload, "_right_keys")
    flags = []
    if first:
        found = _first_of(lk, rk, keys.on, by, left_id, right_id, first[1])
        lk = lk.join(found.select(*by, left_id, F.col("_first")[right_id].alias("_first")), [*by, left_id], "left")
        flags = [F.coalesce(F.col(right_id) == F.col("_first"), F.lit(False)).alias(first[0])]
    pairs = join_split(lk, rk, keys.on, tile, keys.code, keys.codes).withColumn("_both", F.array_intersect("_left_keys", "_right_keys"))
    flags += [F.arrays_overlap(F.col(f"_both.{_KIND}"), F.array(*map(F.lit, rule.kinds()))).alias(rule.name) for rule in rules]
    return (pairs.where(F.array_min("_both") == F.struct(_KIND, _KEY))
            .select(*by, left_id, right_id, *flags, *left_payload, *right_payload))


def first_linked(left: DataFrame, right: DataFrame, rules, by: Sequence[str], left_id: str, right_id: str, order: str,
                 left_payload: Sequence[str] = (), right_payload: Sequence[str] = ()) -> DataFrame:
    """Each linked left record with its right record of the smallest ``order`` (NULLs last, then the smaller id).

    It equals ``first_by`` over ``link`` but forms no pairs, so the work grows with the records, also where many of them
    share a key. Payload columns must be constant per record.
    """
    keys = shared_keys(left, right, rules, by, left_id, right_id, left_payload, [order, *right_payload])
    found = _first_of(keys.left, keys.right, keys.on, by, left_id, right_id, order, left_payload, right_payload)
    return found.select(*by, left_id, *left_payload, *[f"_first.{c}" for c in (right_id, order, *right_payload)])


def spanning_links(left: DataFrame, right: DataFrame, rules, by: Sequence[str], left_id: str, right_id: str) -> DataFrame:
    """Some of the pairs that ``link`` finds, enough to connect all records that its pairs connect; repeated pairs possible.

    Of the records that share a key, each is paired with the smallest one of the other side, so there are no more pairs than keys.
    """
    keys = shared_keys(left, right, rules, by, left_id, right_id)
    of_left = keys.left.join(keys.right.groupBy(*keys.on).agg(F.min(right_id).alias(right_id)), keys.on)
    of_right = keys.right.join(keys.left.groupBy(*keys.on).agg(F.min(left_id).alias(left_id)), keys.on)
    pair = [*by, left_id, right_id]
    return of_left.select(pair).unionByName(of_right.select(pair))


def evaluate_rules(pairs: DataFrame, rules, left_cols: dict | None = None) -> DataFrame:
    """Evaluate rules directly on already-paired rows (columns of both sides present).

    ``left_cols`` maps a left column name to the column holding it in ``pairs``; exact rules
    compare non-empty right values for equality, suffix rules use ``suffix_match``.
    """
    left_cols = left_cols or {}

    def lc(c):
        if c.isidentifier():
            return F.col(left_cols.get(c, c))
        return F.expr(c)

    out = pairs
    for rule in rules:
        if isinstance(rule, ExactRule):
            r = F.col(rule.right)
            cond = F.lit(False)
            for c in rule.left:
                cond = cond | F.coalesce(lc(c) == r, F.lit(False))
            out = out.withColumn(rule.name, non_empty(r) & cond)
        else:
            out = out.withColumn(rule.name, suffix_match(lc(rule.left), F.col(rule.right), rule.min_len, rule.trunk))
    return out


def first_by(pairs: DataFrame, per: Sequence[str], order: Sequence[str], pick: str,
             flag: str = "first") -> DataFrame:
    """Flag, within each ``per`` group, the row with the smallest ``order`` (NULLs last), then ``pick``.

    Exactly one row per group is TRUE. The winner is found with a grouped ``min`` over a struct,
    which Spark aggregates partially before shuffling, so a group holding a large share of all
    rows never lands whole in one task. It is then joined back on the full row key.
    """
    per = list(per)
    key = F.struct(*[x for c in order for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))],
                   F.col(pick).alias(pick))
    winners = (pairs.groupBy(*per).agg(F.min(key).alias("_w"))
                    .select(*per, F.col(f"_w.{pick}").alias(pick), F.lit(True).alias(flag)))
    return (pairs.join(winners, [*per, pick], "left")
                 .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def one_to_one(pairs: DataFrame, by: Sequence[str], left: str, right: str, left_order: str, right_order: str) -> DataFrame:
    """At most one row per ``left`` and per ``right`` record of each ``by`` value.

    Every right record goes to its left record with the smallest ``left_order`` (NULLs last, then the smaller id). Of those
    that went to it, a left record keeps the one with the smallest ``right_order``, by the same rule. ``right_order`` must be
    constant per right record. Both steps are grouped minima, so no large group is held by one task.
    """
    def smallest(order: str, key: str, *more: str) -> Column:
        return F.min(F.struct(F.col(order).isNull().alias("_late"), order, key, *more)).alias("_best")

    given = pairs.groupBy(*by, right).agg(smallest(left_order, left), F.any_value(right_order).alias(right_order))
    given = given.select(*by, right, right_order, f"_best.{left}", f"_best.{left_order}")
    return (given.groupBy(*by, left).agg(smallest(right_order, right, left_order))
            .select(*by, left, f"_best.{right}", f"_best.{left_order}", f"_best.{right_order}"))


def rank_within(df: DataFrame, per: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """1-based position of each row within its ``per`` group; the caller's ``order`` must break ties.

    Rows are range-partitioned by group and order and written, so a large group is a run of consecutive slices.
    Each slice is ranked on its own, and the numbers of rows in the slices before it are added.
    """
    per = list(per)
    sliced = written(df.repartitionByRange(*per, *order).withColumn("_slice", F.spark_partition_id()), "slices")
    earlier = Window.partitionBy(*per).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy(*per, "_slice").agg(F.count("*").alias("_rows"))
              .select(*per, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy(*per, "_slice").orderBy(*order))
    return (sliced.withColumn(name, inside).join(before, [*per, "_slice"])
            .withColumn(name, (F.col(name) + F.col("_before")).cast("int")).select(*df.columns, name))
