"""Repairing a damaged history, comparing stored states and merging into an older layout (all rows are made up)."""

import logging

from pyspark.sql import functions as F

from kinloom import schemas
from kinloom.jobs import history as jobs
from kinloom.jobs.quality import invoice_quarantine
from kinloom.operators.scd2 import altered_versions
from kinloom.plans.refresh import repair
from tests import world
from tests.test_history import _first_history


def _history(spark, rows):
    """Versions from (contact, lead, from day, to day) of January 2024."""
    day = lambda d: world.T(f"2024-01-{d:02d}") if d else None
    given = spark.createDataFrame([(c, lead, day(a), day(b)) for c, lead, a, b in rows],
                                  "contact_id string, lead_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    known = {"business_id": F.lit("x"), "surrogate_id": F.lit("stale"), **{c: F.col(c) for c in given.columns}}
    return given.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.HISTORY.fields])


def _versions(df):
    return sorted(((r.contact_id, r.lead_id or "", r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in df.collect()), key=str)


def test_altered_versions_are_those_that_later_runs_may_not_touch(spark):
    earlier = _history(spark, [("a", "l", 1, None), ("b", "l", 1, 5), ("c", "l", 2, None), ("c", "l", 2, None)])
    later = _history(spark, [("a", "l", 1, 20), ("b", "l", 1, 6), ("c", "l", 2, None), ("d", "l", 15, None), ("e", "l", 3, None)])
    found = {(r.contact_id, r.valid_to.day if r.valid_to else None): (r.earlier_copies, r.expected_copies)
             for r in altered_versions(earlier, later, "2024-01-10 00:00:00").collect()}
    assert found == {("b", 5): (1, 0), ("b", 6): (0, 1), ("c", None): (2, 1), ("e", None): (0, 1)}


def _write_sources(spark, folder):
    src = world.sources(spark)
    for name in ("businesses", "contacts", "leads", "invoices"):
        getattr(src, name).write.parquet(f"{folder}/{name}.parquet")


def test_merge_into_an_older_layout_warns_and_keeps_every_row(spark, tmp_path, caplog):
    _write_sources(spark, tmp_path)
    _, hist = _first_history(spark)
    old = hist.drop("lead_type").withColumns({
        "contact_company": F.lit("Made Up Ltd"), "first_invoice_date": F.col("first_invoice_date").cast("date"),
        "contact_lead_first_match": F.col("contact_lead_first_match").cast("bigint") * 3})
    old.write.parquet(str(tmp_path / "contact_lead_history_legacy.parquet"))
    with caplog.at_level(logging.WARNING):
        found = jobs.history_schema_change(spark, str(tmp_path), world.RUN2).collect()
    assert all(c in caplog.text for c in ("contact_company", "first_invoice_date", "contact_lead_first_match"))
    # Pairs whose lead has a type get a new version; the pair of the untyped lead does not exist here.
    typed = {(r.contact_id, r.lead_id) for r in hist.where("lead_type is not null").collect()}
    assert len(found) == 5 + len(typed)
    assert {(r.contact_id, r.lead_id) for r in found if r.valid_to} == typed
    assert {r.first_invoice_date for r in found if r.contact_id == "c1"} == {"2024-01-10"}
    assert {r.contact_lead_first_match for r in found if r.lead_id == "l2"} == {True}


def test_clean_invoices_keep_their_columns(spark, tmp_path):
    _write_sources(spark, tmp_path)
    bad = invoice_quarantine(spark, str(tmp_path), str(tmp_path / "split"))
    clean = spark.table("invoices_clean")
    assert clean.columns == [f.name for f in schemas.INVOICES.fields] and bad.columns == [*clean.columns, "reason"]
    assert clean.count() + bad.count() == len(world.INVOICES)
