"""Publishing, rejecting and resuming histories in a store, and components of long chains."""

import logging

import pytest
from pyspark.sql import functions as F

from kinloom.jobs import history as jobs
from kinloom.operators.graph import components
from kinloom.plans import refresh as refreshes
from kinloom.plans.refresh import backfill, merge_snapshot, refresh, restate_and_rebuild, snapshot_for
from kinloom.sources.files import write_files
from tests.test_history import _first_history
from tests.test_history_upkeep import _write_sources as write_sources


def _rows(df):
    return sorted(map(str, df.collect()))


def test_overwriting_partitioned_files_removes_old_partitions(spark, tmp_path):
    path = str(tmp_path / "parts")
    write_files(spark.createDataFrame([("a", 1), ("b", 2)], "p string, x int"), path, ["p"])
    write_files(spark.createDataFrame([("a", 3)], "p string, x int"), path, ["p"])
    assert [tuple(r) for r in spark.read.parquet(path).select("p", "x").collect()] == [("a", 3)]


def test_components_resolve_a_chain_of_two_thousand_links(spark):
    edges = spark.range(2000).selectExpr("id as a", "id + 1 as b")
    found = components(edges, "a", "b").collect()
    assert len(found) == 2001 and {r.component for r in found} == {0}


def _daily(spark, tmp_path, end="2024-02-02 13:00:00"):
    return jobs.published_history(spark, str(tmp_path), "2024-02-01 13:00:00", end, store_root=str(tmp_path / "store"), name="test_names.history")


def test_published_name_outlasts_the_session_and_a_publish_that_broke_off(spark, tmp_path):
    write_sources(spark, tmp_path)
    first = _rows(_daily(spark, tmp_path))
    spark.sql("DROP VIEW test_names.history")  # as in a new session without a lasting catalog
    assert _rows(_daily(spark, tmp_path)) == first
    spark.sql("CREATE OR REPLACE VIEW test_names.history AS SELECT 1 AS stale")
    assert _rows(_daily(spark, tmp_path)) == first


def test_readers_keep_the_earlier_history_when_a_run_is_rejected(spark, tmp_path, monkeypatch, caplog):
    write_sources(spark, tmp_path)
    first = _rows(_daily(spark, tmp_path))
    monkeypatch.setattr(refreshes, "blocking_failures", lambda report: [("detect_active_records", 3)])
    with caplog.at_level(logging.WARNING):
        assert _rows(_daily(spark, tmp_path, "2024-02-03 13:00:00")) == first
    assert "detect_active_records" in caplog.text


def test_each_tenant_view_counts_its_own_rows(spark, tmp_path):
    _, history = _first_history(spark)
    history.unionByName(history.withColumn("business_id", F.lit("y-2"))).write.parquet(str(tmp_path / "contact_lead_history.parquet"))
    found = jobs.tenant_views(spark, str(tmp_path), "tenant_history")
    assert {tuple(r) for r in found.collect()} == {("x", 5), ("y-2", 5)}
    assert spark.table("tenant_history_y_2").count() == 5
