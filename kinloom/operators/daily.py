"""How many records were in force on each day, from versions with a start and an end."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_day_after(moment: str, hour: int) -> Column:
    """The first day whose ``hour`` o'clock is at or after a TIMESTAMP_NTZ column."""
    return F.to_date(F.expr(f"{moment} - INTERVAL {hour} HOURS + INTERVAL '86399.999999' SECOND"))


def count_by_day(spans: DataFrame, by: Sequence[str], record: str, first: dt.date, last: dt.date) -> DataFrame:
    """(by..., day, n): how many different ``record`` values the spans [start, stop) of days cover, where there are any.

    A record counts once a day however many of its spans cover it. Spans are reduced to one per record and first day
    before they are sorted, so a record has at most as many as there are days. Nothing is spread out into one row
    per day until the counts are summed.
    """
    by, end = list(by), last + dt.timedelta(1)
    inside = spans.select(*by, record, F.greatest("start", F.lit(first)).alias("start"), F.least(F.coalesce("stop", F.lit(end)), F.lit(end)).alias("stop"))
    longest = inside.where("start < stop").groupBy(*by, record, "start").agg(F.max("stop").alias("stop"))
    before = F.max("stop").over(Window.partitionBy(*by, record).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    # What each span adds to the days that earlier ones already cover.
    added = longest.withColumn("start", F.greatest("start", before)).where("start < stop")
    steps = added.select(*by, F.inline(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("step")),
                                               F.struct(F.col("stop").alias("day"), F.lit(-1).alias("step")))))
    change = steps.groupBy(*by, "day").agg(F.sum("step").alias("step"))
    order = Window.partitionBy(*by).orderBy("day")
    level = change.select(*by, "day", F.sum("step").over(order).alias("n"), F.lead("day").over(order).alias("next"))
    return level.where("n > 0").select(*by, F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "n")
