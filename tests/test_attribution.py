"""Crediting leads and contacts once, and ranks within large groups, against plain versions."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kinloom.jobs import linking
from kinloom.operators.linkage import one_to_one, rank_within
from tests import world


def _day(n):
    return None if n is None else dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_one_to_one_equals_choosing_by_hand(spark):
    dice = random.Random(4)
    invoiced = {f"c{i}": _day(dice.choice([None, 1, 2, 3])) for i in range(12)}
    created = {f"l{i}": _day(dice.choice([None, 1, 2, 3])) for i in range(15)}
    pairs = sorted({(b, dice.choice(list(invoiced)), dice.choice(list(created))) for b in "xy" for _ in range(60)})
    late = lambda day: (day is None, day or _day(0))
    given = {}
    for b, c, l in pairs:
        given[b, l] = min(given.get((b, l), c), c, key=lambda c: (late(invoiced[c]), c))
    kept = {}
    for (b, l), c in given.items():
        kept[b, c] = min(kept.get((b, c), l), l, key=lambda l: (late(created[l]), l))
    table = spark.createDataFrame([(*p, invoiced[p[1]], created[p[2]]) for p in pairs], "b string, c string, l string, invoiced date, created date")
    found = one_to_one(table, ["b"], "c", "l", "invoiced", "created").collect()
    assert {tuple(r) for r in found} == {(b, c, l, invoiced[c], created[l]) for (b, c), l in kept.items()}
    assert len(found) == len(kept) == len({(r.b, r.l) for r in found})
    assert one_to_one(table.limit(0), ["b"], "c", "l", "invoiced", "created").count() == 0


def _stored(spark, tmp_path):
    leads = [*world.LEADS, ("l6", "x", "ann@x.com", None, None, "enquiry", world.T("2024-01-09"), None),
             ("l7", "y", None, "nobody", None, None, world.T("2024-01-31"), None)]
    sources = world.sources(spark, leads=leads)
    for name in ("businesses", "contacts", "leads", "invoices"):
        getattr(sources, name).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_lead_and_contact_is_credited_once(spark, tmp_path):
    found = linking.one_to_one_attribution(spark, _stored(spark, tmp_path))
    assert found.columns == ["business_id", "contact_id", "lead_id", "first_invoice_date", "lead_created_at"]
    # l1 and l6 match c1 and c4; the invoice of c4 comes first. l2 goes to c1.
    assert sorted((r.contact_id, r.lead_id) for r in found.collect()) == [("c1", "l2"), ("c2", "l3"), ("c4", "l1")]


def test_a_large_group_is_ranked_in_several_slices(spark):
    rows = spark.range(60_000).selectExpr("if(id % 10 = 0, id % 70, -1) as g", "if(id % 3 = 0, null, id % 5) as v", "id")
    order = [F.col("v").asc_nulls_last(), F.col("id").desc()]
    found = rank_within(rows, ["g"], order, "n")
    plain = rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert found.exceptAll(plain).count() == plain.exceptAll(found).count() == 0
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "_slice" in plan and rank_within(rows.limit(0), ["g"], order, "n").count() == 0
