"""Snapshot, type-2 merge and audits on the small hand-made world (see world.py)."""

import collections

import pytest
from pyspark.sql import functions as F

from kinloom import schemas
from kinloom.operators import scd2
from kinloom.plans import contact_leads as cl
from kinloom.plans.refresh import merge_snapshot, snapshot_for

from tests import world

FLAG_NAMES = {"contact_email_match": "email", "contact_phone_match": "phone",
              "contact_mobile_match": "mobile", "contact_name_match": "name"}


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _frozen(spark, df):
    """Materialise a small result so that later runs do not re-derive it."""
    return spark.createDataFrame(df.collect(), df.schema)


def _first_history(spark):
    src = world.sources(spark)
    snap = snapshot_for(src, cl.empty_history(spark), world.RUN1)
    return src, _frozen(spark, merge_snapshot(cl.empty_history(spark), snap, world.RUN1))


def _summary(df):
    out = {}
    for r in df.collect():
        flags = tuple(sorted(n for f, n in FLAG_NAMES.items() if r[f]))
        out[(r.contact_id, r.lead_id)] = (flags, r.contact_lead_first_match, r.first_invoice_date)
    return out


def test_second_run_changes_nothing(spark):
    src, hist = _first_history(spark)
    merged = merge_snapshot(hist, snapshot_for(src, hist, world.RUN2), world.RUN2)
    assert _bag(merged) == _bag(hist)


def test_changed_email_opens_all_false_version_without_placeholder(spark):
    _, hist = _first_history(spark)
    contacts = [r if r[0] != "c4" else (r[0], r[1], "other@x.com", *r[3:]) for r in world.CONTACTS]
    src = world.sources(spark, contacts=contacts)
    merged = merge_snapshot(hist, snapshot_for(src, hist, world.RUN2), world.RUN2)
    c4 = merged.where("contact_id = 'c4'").orderBy("valid_from").collect()
    assert [(r.lead_id, r.valid_to is None) for r in c4] == [("l1", False), ("l1", True)]
    assert not any(c4[1][f] for f in schemas.SNAPSHOT_BOOL)


def test_deleted_lead_closes_pair_and_moves_first_match(spark):
    _, hist = _first_history(spark)
    leads = [r if r[0] != "l2" else (*r[:7], world.T("2024-02-01 12:00:00")) for r in world.LEADS]
    src = world.sources(spark, leads=leads)
    merged = merge_snapshot(hist, snapshot_for(src, hist, world.RUN2), world.RUN2)
    open_rows = _summary(scd2.current(merged))
    assert ("c1", "l2") not in open_rows
    assert open_rows[("c1", "l1")][1] is True


def test_new_name_match_replaces_placeholder(spark):
    _, hist = _first_history(spark)
    leads = [r if r[0] != "l4" else (r[0], r[1], r[2], "cy", *r[4:]) for r in world.LEADS]
    src = world.sources(spark, leads=leads)
    merged = merge_snapshot(hist, snapshot_for(src, hist, world.RUN2), world.RUN2)
    open_rows = _summary(scd2.current(merged))
    assert ("c3", None) not in open_rows
    assert open_rows[("c3", "l4")][1] is True


def test_all_leads_deleted_closes_everything(spark):
    _, hist = _first_history(spark)
    gone = world.T("2024-02-01 06:00:00")
    src = world.sources(spark, leads=[(*r[:7], gone) for r in world.LEADS])
    merged = merge_snapshot(hist, snapshot_for(src, hist, world.RUN2), world.RUN2)
    assert scd2.current(merged).count() == 0
    assert merged.count() == 5


def test_refreshing_one_tenant_leaves_the_other_untouched(spark):
    _, hist = _first_history(spark)
    src = world.sources(spark, leads=[(*r[:7], world.T("2024-02-01 06:00:00")) for r in world.LEADS])
    merged = merge_snapshot(hist, snapshot_for(src, hist, world.RUN2, ["y"]), world.RUN2, ["y"])
    assert _bag(merged) == _bag(hist)


def test_merging_the_same_snapshot_twice_is_a_no_op(spark):
    src, hist = _first_history(spark)
    snap = snapshot_for(src, cl.empty_history(spark), world.RUN1)
    again = merge_snapshot(hist, snap, world.RUN1)
    assert _bag(again) == _bag(hist)


def test_merge_refuses_an_earlier_run_time(spark):
    src, hist = _first_history(spark)
    snap = snapshot_for(src, hist, "2024-01-15 00:00:00")
    with pytest.raises(ValueError):
        merge_snapshot(hist, snap, "2024-01-15 00:00:00")


def test_merge_fails_on_repeated_snapshot_key(spark):
    src, hist = _first_history(spark)
    snap = snapshot_for(src, hist, world.RUN2)
    with pytest.raises(Exception, match="repeated"):
        merge_snapshot(hist, snap.unionByName(snap.limit(1)), world.RUN2).collect()


def test_restate_drops_later_versions_and_reopens_closed_ones(spark):
    _, hist = _first_history(spark)
    src = world.sources(spark, leads=[(*r[:7], world.T("2024-02-01 06:00:00")) for r in world.LEADS])
    merged = _frozen(spark, merge_snapshot(hist, snapshot_for(src, hist, world.RUN2), world.RUN2))
    back = scd2.restate(merged, world.RUN2)
    assert _bag(back) == _bag(hist)
    assert scd2.restate(merged, None).count() == 0


def _audit_history(spark, rows):
    base = {c: None for c in schemas.HISTORY_COLUMNS}
    out = []
    for contact, lead, first in rows:
        r = dict(base, business_id="x", contact_id=contact, lead_id=lead, surrogate_id=f"{contact}{lead}",
                 contact_lead_first_match=first, valid_from=world.T("2024-01-01"))
        out.append(tuple(r[c] for c in schemas.HISTORY_COLUMNS))
    return spark.createDataFrame(out, schemas.HISTORY)


def test_as_of_and_change_feed(spark):
    _, hist = _first_history(spark)
    src = world.sources(spark, leads=[(*r[:7], world.T("2024-02-01 06:00:00")) for r in world.LEADS])
    merged = merge_snapshot(hist, snapshot_for(src, hist, world.RUN2), world.RUN2)
    assert scd2.as_of(merged, "2024-02-01 12:00:00").count() == 5
    assert scd2.as_of(merged, world.RUN2).count() == 0
    feed = scd2.change_feed(merged, world.RUN1, world.RUN2, ["surrogate_id"])
    assert {r.change for r in feed.collect()} == {"close"} and feed.count() == 5
    assert scd2.overlapping_keys(merged, "surrogate_id").count() == 0
    assert scd2.overlapping_keys(merged.unionByName(merged), "surrogate_id").count() == 5
