"""Keyed linking against the plain definition of each rule."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinloom.operators.linkage import ExactRule, SuffixRule, evaluate_rules, join_split, link, suffix_match
from kinloom.plans import contact_leads as cl
from tests import world

SUFFIX_CASES = [
    ("0298765432", "98765432", True),
    ("98765432", "0298765432", True),
    ("0412345678", "61412345678", True),
    ("61412345678", "0412345678", False),
    ("0298765432", "61298765432", False),
    ("0412345678", "95678", True),
    ("12345", "12345", True),
    ("1234", "1234", False),
    (None, "12345", False),
]


def _pairs(spark, cs, ls):
    left = spark.createDataFrame([("b", f"c{i}", c) for i, c in enumerate(cs)], "b string, cid string, c string")
    right = spark.createDataFrame([("b", f"l{i}", l) for i, l in enumerate(ls)], "b string, lid string, l string")
    return left, right


@pytest.mark.parametrize("c,l,expected", SUFFIX_CASES)
def test_suffix_rule_hand_cases(spark, c, l, expected):
    left, right = _pairs(spark, [c], [l])
    rule = SuffixRule("m", left="c", right="l")
    keyed = link(left, right, [rule], by=["b"], left_id="cid", right_id="lid").collect()
    direct = left.crossJoin(right.drop("b")).select(suffix_match(F.col("c"), F.col("l")).alias("m")).first().m
    assert direct is expected
    assert (len(keyed) == 1 and keyed[0].m) is expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="014", min_size=3, max_size=8), min_size=1, max_size=12),
       st.lists(st.text(alphabet="014", min_size=3, max_size=8), min_size=1, max_size=12))
def test_keyed_suffix_link_equals_all_pairs(spark, cs, ls):
    left, right = _pairs(spark, cs, ls)
    rule = SuffixRule("m", left="c", right="l")
    keyed = {(r.cid, r.lid) for r in link(left, right, [rule], by=["b"], left_id="cid", right_id="lid").collect()}
    want = {(f"c{i}", f"l{j}") for (i, c), (j, l) in itertools.product(enumerate(cs), enumerate(ls))
            if len(c) >= 5 and len(l) >= 5 and (l.endswith(c) or c.endswith(l) or
                                                (c.startswith("04") and (l.endswith(c[1:]) or c.endswith(l[1:]))))}
    assert keyed == want


def test_exact_rule_ignores_empty_and_null_and_flags_every_rule(spark):
    left = spark.createDataFrame([("b", "c1", "a@x", "ann lee", "ann", "lee"), ("b", "c2", "", "", None, "x"),
                                  ("b2", "c3", "a@x", None, None, None)],
                                 "b string, cid string, email string, name string, first string, last string")
    right = spark.createDataFrame([("b", "l1", "a@x", "ann lee"), ("b", "l2", "", ""), ("b", "l3", None, "ann lee")],
                                  "b string, lid string, lemail string, lname string")
    rules = [ExactRule("e", ["email"], "lemail"), ExactRule("n", ["name", "concat(first, ' ', last)"], "lname")]
    got = {(r.cid, r.lid, r.e, r.n) for r in link(left, right, rules, by=["b"], left_id="cid", right_id="lid").collect()}
    assert got == {("c1", "l1", True, True), ("c1", "l3", False, True)}
    direct = evaluate_rules(left.join(right, "b"), rules).where("e OR n")
    assert {(r.cid, r.lid, r.e, r.n) for r in direct.collect()} == got


def test_link_plan_has_no_product_or_python(spark):
    left, right = _pairs(spark, ["0412345678"], ["61412345678"])
    plan = link(left, right, [SuffixRule("m", "c", "l")], by=["b"], left_id="cid", right_id="lid")
    text = plan._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_heavy_key_is_spread_over_tasks_without_losing_pairs(spark):
    left = spark.range(900).selectExpr("'b' as b", "id as cid", "if(id < 700, '0400000000', if(id < 710, null, string(id))) as k")
    right = spark.range(600).selectExpr("'b' as b", "id as lid", "if(id < 500, '0400000000', string(id + 250)) as k")
    plain, split = left.join(right, ["b", "k"]), join_split(left, right, ["b", "k"], tile=50)
    assert split.columns == plain.columns
    assert split.exceptAll(plain).count() == plain.exceptAll(split).count() == 0
    assert plain.count() == 700 * 500 + 100
    tasks = split.where("k = '0400000000'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 700 * 500 / 2


def test_linking_with_heavy_keys_equals_plain_linking(spark):
    left = spark.range(80).selectExpr("'b' as b", "id as cid", "if(id % 2 = 0, '0412345678', concat('02', 98765000 + id)) as c")
    right = spark.range(60).selectExpr("'b' as b", "id as lid", "if(id % 3 = 0, '412345678', string(98765000 + id)) as l")
    plain, split = (link(left, right, [SuffixRule("m", left="c", right="l")], by=["b"], left_id="cid", right_id="lid", tile=tile)
                    for tile in (2048, 5))
    assert plain.count() == 40 * 20 + 20 and split.exceptAll(plain).count() == plain.exceptAll(split).count() == 0


def test_only_keys_that_both_sides_have_are_joined(spark):
    left, right = _pairs(spark, [f"02{i:04d}5550" for i in range(50)] + ["0412345678"], [f"03{i:04d}6660" for i in range(40)] + ["61412345678"])
    found = link(left, right, [SuffixRule("m", "c", "l")], by=["b"], left_id="cid", right_id="lid")
    assert [(r.cid, r.lid) for r in found.collect()] == [("c50", "l40")]
    stored = [f for f in found.inputFiles() if "shared-keys" in f]
    assert stored and spark.read.parquet(*stored).select("_record").distinct().count() == 2


def test_repeated_ids_and_missing_tenants_link_by_every_row(spark):
    left = spark.createDataFrame([("b", "c1", "12345678"), ("b", "c1", "87654321"), ("b", None, "87654321"), (None, "c2", "12345678")], "b string, cid string, c string")
    right = spark.createDataFrame([("b", "l1", "12345678"), ("b", "l2", "87654321"), (None, "l3", "12345678")], "b string, lid string, l string")
    found = link(left, right, [SuffixRule("m", "c", "l")], by=["b"], left_id="cid", right_id="lid").collect()
    assert {(r.cid, r.lid) for r in found} == {("c1", "l1"), ("c1", "l2"), (None, "l2")} and len(found) == 3


def test_first_matches_and_snapshots_do_not_link_again(spark):
    contacts, leads = world.sources(spark).cleaned(world.RUN1)
    for table in (cl.linked_with_first(contacts, leads), cl.contact_lead_snapshot(contacts, leads, cl.empty_history(spark))):
        assert "Generate" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_are_not_shuffled_after_they_are_formed(spark):
    left, right = _pairs(spark, ["0412345678"] * 30, ["61412345678"] * 20)
    found = link(left, right, [SuffixRule("m", "c", "l")], by=["b"], left_id="cid", right_id="lid")
    after_join = found._jdf.queryExecution().executedPlan().toString().split("Join")[0]
    assert "Exchange" not in after_join and "Aggregate" not in after_join
    assert found.count() == found.distinct().count() == 600


def test_pairs_with_several_shared_keys_come_once_with_all_flags_and_the_first_match(spark):
    left = spark.createDataFrame([("b", "c1", "a@x", "ann", "12345678"), ("b", "c2", "a@x", "bob", "12345678")],
                                 "b string, cid string, e string, n string, p string")
    right = spark.createDataFrame([("b", "l1", "a@x", "ann", "012345678", None), ("b", "l2", "a@x", None, None, 7), ("b", "l3", None, "bob", "345678", 7)],
                                  "b string, lid string, le string, ln string, lp string, made int")
    rules = [ExactRule("email", ["e"], "le"), ExactRule("name", ["n"], "ln"), SuffixRule("phone", "p", "lp")]
    for tile in (2048, 1):
        found = link(left, right, rules, by=["b"], left_id="cid", right_id="lid", right_payload=["made"], tile=tile, first=("first", "made"))
        assert sorted((r.cid, r.lid, r.email, r.name, r.phone, r.first) for r in found.collect()) == [
            ("c1", "l1", True, True, True, False), ("c1", "l2", True, False, False, True), ("c1", "l3", False, False, True, False),
            ("c2", "l1", True, False, True, False), ("c2", "l2", True, False, False, True), ("c2", "l3", False, True, True, False)]


def test_pairs_that_no_longer_match_are_told_from_their_own_values(spark):
    contacts, leads = world.sources(spark).cleaned(world.RUN1)
    before = cl.contact_lead_snapshot(contacts, leads, cl.empty_history(spark))
    history = before.selectExpr("*", f"TIMESTAMP_NTZ '{world.RUN1}' AS valid_from", "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to")
    edited = contacts.withColumn("email", F.when(F.col("contact_id") != "c4", F.col("email")))
    linked = cl.linked_with_first(edited, leads)
    now = cl.contact_lead_snapshot(edited, leads, history, linked=linked.alias("pairs_now"))
    flags = ["contact_lead_first_match", *cl.RULE_FLAGS]
    assert [tuple(r) for r in now.where("contact_id = 'c4'").select("lead_id", "contact_email", *flags).collect()] == [("l1", None, *[False] * 5)]
    assert now.where("lead_id IS NOT NULL").count() == before.where("lead_id IS NOT NULL").count() == linked.count() + 1
    # once for the pairs, once for the contacts without any
    assert now._jdf.queryExecution().analyzed().toString().count("SubqueryAlias pairs_now") == 2
