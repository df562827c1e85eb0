"""Approximate and iterative operators against exact answers, and dated backfills against
step-by-step refreshes on the small hand-made world."""

import collections
import os
from kinloom.operators.graph import connected_components
from kinloom.plans import contact_leads as cl
from kinloom.plans.refresh import backfill, merge_snapshot, snapshot_for

from tests import world


def test_connected_components_equal_union_find(spark):
    edges = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("e", "4"), ("f", "4"), ("f", "5"),
             ("g", "5"), ("a", "6")]
    comp = connected_components(spark.createDataFrame(edges, "l string, r string"), "l", "r")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for l, r in edges:
        parent[find("L" + l)] = find("R" + r)
    groups = collections.defaultdict(set)
    for l, _ in edges:
        groups[find("L" + l)].add(l)
    want = {l: min(g) for g in groups.values() for l in g}
    assert {r.l: r.group_id for r in comp["left"].collect()} == want


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def _stepwise(spark, src, times):
    hist = cl.empty_history(spark)
    for t in times:
        snap = snapshot_for(src, hist, t, as_of=True)
        hist = spark.createDataFrame(merge_snapshot(hist, snap, t, check_time=False).collect(), hist.schema)
    return _bag(hist.collect())


def _dated_world(spark):
    # made-up changes over three days: a lead arrives, another is deleted, an invoice lands late
    leads = list(world.LEADS) + [("l6", "x", None, "cy", None, "enquiry", world.T("2024-02-02 12:00:00"), None)]
    leads = [r if r[0] != "l2" else (*r[:7], world.T("2024-02-03 06:00:00")) for r in leads]
    return world.sources(spark, leads=leads)
