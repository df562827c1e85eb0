"""Reject documents whose text statistics lie far from those of their language and source.

Plain rules come first (too few words, mostly repeated phrases). For the rest, each group of documents of
one language and source gets a minimum-covariance-determinant estimate of location and scatter: the
estimate is refitted to the three quarters of the group that lie closest to it until it settles, so junk
in the group does not shift it. Documents with a large Mahalanobis distance are rejected.

Everything is built from Spark expressions. A group with few documents uses the estimate of its
language, and a rare language that of all documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinloom.session import written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LOUD = "ABCDEFGHIJKLMNOPQRSTUVWXYZ!"
FEATURES = ("word_length", "symbols", "loud", "repeats")
NOISE = 0.05  # standard deviation below which a feature's spread says nothing
SMALL_GROUP = 100
STEPS = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, size: Column) -> Column:
    """Number of words in three-word windows that occur more than once."""
    windows = F.transform(F.sequence(F.lit(1), size - 2), lambda i: F.struct(
        F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"), i.alias("i")))
    hash_at = lambda s, i: F.get(s, i)["h"]
    repeated = _let(F.sort_array(windows), lambda s: F.sort_array(F.filter(F.transform(s, lambda x, j: F.when(
        (x["h"] == hash_at(s, j + 1)) | ((j > 0) & (x["h"] == hash_at(s, F.greatest(j - 1, F.lit(0))))), x["i"])), F.isnotnull)))
    covered = F.aggregate(repeated, F.struct(F.lit(-9).alias("last"), F.lit(0).alias("n")), lambda a, x: F.struct(
        x.alias("last"), (a["n"] + F.least(F.lit(3), x - a["last"])).alias("n")), lambda a: a["n"])
    return F.when(size < 4, 0).otherwise(covered)


def text_statistics(text: str | Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_loud; zeros for NULL."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    filled = lambda x: F.length(F.translate(x, " \t\n\x0b\x0c\r", "")) > 0
    lines = F.filter(F.split(text, "\n"), filled)
    words = F.filter(F.split(text, SPACE), lambda x: x != "")
    counted = _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w, F.size(w)).alias("repeats")))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    return _let(counted, lambda c: F.struct(
        c["n"].cast("long").alias("n_words"), F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        c["repeats"].cast("long").alias("n_repeat_words"), without(LOUD).cast("long").alias("n_loud")))


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Rows with ``d``, the squared Mahalanobis distance to their group's estimate (m_i, l_i_j)."""
    found, total = rows.join(estimates, "cell"), F.lit(0.0)
    for i, x in enumerate(FEATURES):
        rest = F.col(x) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"y_{j}")
        found = found.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
        total = total + F.col(f"y_{i}") * F.col(f"y_{i}")
    return found.withColumn("d", total).select(*rows.columns, "d")


def _with_root(moments: DataFrame) -> DataFrame:
    """Cholesky factor l_i_j of the covariances c_i_j, each group in one row."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(NOISE**2))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return moments.select("cell", *[c for c in moments.columns if c[:2] in ("m_", "l_")])


def _fit(rows: DataFrame) -> DataFrame:
    """One row per cell: the estimate after repeated fits to the closest three quarters of the cell."""
    size = len(FEATURES)
    spread = [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(x) for x in FEATURES]
    start = rows.groupBy("cell").agg(*spread)
    start = start.select("cell", *[F.col(x)[1].alias(f"m_{i}") for i, x in enumerate(FEATURES)], *[
        (F.pow((F.col(x)[2] - F.col(x)[0]) / 1.349, 2) + NOISE**2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i, x in enumerate(FEATURES) for j in range(i + 1)])
    estimates = written(_with_root(start), "estimates")
    for _ in range(STEPS):
        near = _distance(rows, estimates)
        limits = written(near.groupBy("cell").agg(F.percentile_approx("d", 0.75).alias("limit")), "limits")
        moments = near.join(limits, "cell").where("d <= limit").groupBy("cell").agg(
            *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(FEATURES)],
            *[(F.covar_pop(FEATURES[i], FEATURES[j]) + (NOISE**2 if i == j else 0)).alias(f"c_{i}_{j}") for i in range(size) for j in range(i + 1)])
        estimates = written(_with_root(moments), "estimates")
    return estimates


def reject_outliers(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language: str = "lang",
                    source: str = "source", min_words: int = 50, max_repeated: int = 50, deviations: float = 10.0) -> DataFrame:
    """(id, statistics, base_failed, distance, kept) for each row.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` percent of them in repeated three-word
    windows. Other documents are kept if their distance is below the chi-square quantile that a normal value
    exceeds ``deviations`` standard deviations out. NULL texts have no words; a NULL language or source
    is a group of its own. ``distance`` is NULL where the plain rules decide.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(language).cast("string").alias("lang"), F.col(source).cast("string").alias("source"),
                            text_statistics(text_column).alias("s")).select("id", "lang", "source", "s.*")
    rows = rows.withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    rows = written(rows, "statistics")

    share = lambda c: F.sqrt(F.col(c) / F.col("n_words"))
    pairs = written(rows.where("not base_failed").groupBy("lang", "source").count(), "groups")
    cells = pairs.withColumn("all", F.sum("count").over(Window.partitionBy("lang"))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.to_json(F.when(F.col("count") >= SMALL_GROUP, F.array("lang", "source"))
                  .when(F.col("all") >= SMALL_GROUP, F.array("lang")).otherwise(F.array().cast("array<string>"))).alias("cell"))
    cells = written(cells, "cells")
    good = rows.where("not base_failed").join(cells, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))).select(
        "id", "cell", F.log(F.col("word_chars") / F.col("n_words")).alias("word_length"), share("n_symbols").alias("symbols"),
        share("n_loud").alias("loud"), share("n_repeat_words").alias("repeats"),
        *[c for c in rows.columns if c not in ("id", "lang", "source")])
    good = written(good, "features")
    near = _distance(good, _fit(good))
    middle = written(near.groupBy("cell").agg(F.percentile_approx("d", 0.5).alias("middle")), "medians")
    chi = lambda z: len(FEATURES) * (1 - 2 / (9 * len(FEATURES)) + z * (2 / (9 * len(FEATURES))) ** 0.5) ** 3
    # Scaled so that the median distance is that of normal data, but never magnified.
    distance = F.col("d") * F.least(F.lit(1.0), chi(0) / F.greatest("middle", F.lit(1e-9)))
    judged = near.join(middle, "cell").withColumn("distance", distance).withColumn("kept", F.col("distance") <= chi(deviations))
    names = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    failed = rows.where("base_failed").withColumns({"kept": F.lit(False), "distance": F.lit(None).cast("double")})
    return judged.select(names).unionByName(failed.select(names)).withColumnRenamed("id", id_column)
