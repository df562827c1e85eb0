"""Runnable history, audit and refresh jobs over a folder of source tables.

Jobs that write take a ``store_root`` (a shared folder); when it is omitted they write under the
session's warehouse folder, in a fresh folder per call so that separate calls never see each
other's versions.
"""

from __future__ import annotations

import logging
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom import schemas
from kinloom.functions.text import surrogate_key
from kinloom.operators import audits as A
from kinloom.operators import scd2
from kinloom.plans import contact_leads as cl
from kinloom.plans import refresh as R
from kinloom.plans.erasure import move_erased
from kinloom.session import scratch_path, warehouse_root
from kinloom.sources.files import create_database, create_view, read_source
from kinloom.sources.history_store import HistoryStore

RUN_TS = cl.DEFAULT_RUN_TS
HISTORY_COLUMNS = schemas.HISTORY_COLUMNS
VIEWS_AT_ONCE = 100  # tenant views that one query counts
_log = logging.getLogger(__name__)


def read_history(spark, source_dir) -> DataFrame:
    """All stored versions with the fixed 22-column schema; empty (same schema) if absent."""
    path = f"{source_dir.rstrip('/')}/contact_lead_history.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return cl.empty_history(spark)
    return read_source(spark, source_dir, "contact_lead_history").select(*HISTORY_COLUMNS)


def sources(spark, source_dir) -> R.Sources:
    return R.Sources(*(read_source(spark, source_dir, n) for n in ("businesses", "contacts", "leads", "invoices")))


def _fresh_root(spark, label: str, store_root: str | None) -> str:
    if store_root:
        return store_root.rstrip("/")
    return f"{warehouse_root(spark)}/kinloom/{label}-{uuid.uuid4().hex[:12]}"


# ----------------------------------------------------------------------------- merge pieces

def _merge_parts(spark, source_dir, run_ts, tenants):
    hist = read_history(spark, source_dir)
    snap = R.snapshot_for(sources(spark, source_dir), hist, run_ts, tenants)
    scd2.check_run_time(hist, run_ts)
    return scd2.merge_parts(hist, snap, schemas.KEY, schemas.TRACKED, run_ts, cl.tenant_filter("business_id", tenants))


def scd2_merge(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """The stored history with the snapshot at ``run_ts`` folded in."""
    hist = read_history(spark, source_dir)
    snap = R.snapshot_for(sources(spark, source_dir), hist, run_ts, tenants)
    return R.merge_snapshot(hist, snap, run_ts, tenants)


def scd2_changes(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """The versions a merge opens: new, returning and changed keys."""
    return _merge_parts(spark, source_dir, run_ts, tenants)["opened"]


def scd2_hard_deletes(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Open rows of the run's tenants closed because their key left the snapshot."""
    return _merge_parts(spark, source_dir, run_ts, tenants)["closed_deleted"]


def scd2_current(spark, source_dir) -> DataFrame:
    """The open versions of the stored history."""
    return scd2.current(read_history(spark, source_dir))


def history_as_of(spark, source_dir, as_of="2024-07-01 00:00:00") -> DataFrame:
    """The versions valid at ``as_of``."""
    return scd2.as_of(read_history(spark, source_dir), as_of)


def history_change_feed(spark, source_dir, t1="2024-12-01 13:00:00", t2="2024-12-31 13:00:00") -> DataFrame:
    """Open and close events in ``(t1, t2]``."""
    return scd2.change_feed(read_history(spark, source_dir), t1, t2,
                            ["business_id", "contact_id", "lead_id", "surrogate_id"])


def history_overlaps(spark, source_dir) -> DataFrame:
    """Keys whose versions overlap in time."""
    return scd2.overlapping_keys(read_history(spark, source_dir), "surrogate_id", ["business_id"]).select(
        "business_id", "surrogate_id", "versions")


def history_key_check(spark, source_dir) -> DataFrame:
    """Stored rows whose surrogate_id is not the key rule's lower-case MD5."""
    h = read_history(spark, source_dir).withColumn(
        "expected_id", surrogate_key("business_id", "contact_id", F.coalesce("lead_id", F.lit(""))))
    return (h.where(~F.col("surrogate_id").eqNullSafe(F.col("expected_id")))
             .select("business_id", "contact_id", "lead_id", "surrogate_id", "expected_id", "valid_from"))


def first_match_churn(spark, source_dir) -> DataFrame:
    """Contacts whose first-match lead changed: at least two distinct first leads in any version."""
    h = read_history(spark, source_dir).where(F.coalesce("contact_lead_first_match", F.lit(False)))
    return (h.where(F.col("lead_id").isNotNull()).select("business_id", "contact_id", "lead_id").distinct()
             .groupBy("business_id", "contact_id").agg(F.count(F.lit(1)).alias("first_leads"))
             .where(F.col("first_leads") >= 2))


def history_continuity(spark, source_dir, taken_at="2024-06-30 13:00:00") -> DataFrame:
    """Past versions that runs after ``taken_at`` lost, altered or backdated, by an earlier stored state."""
    earlier = spark.read.schema(schemas.HISTORY).parquet(f"{source_dir.rstrip('/')}/contact_lead_history_earlier.parquet")
    return scd2.altered_versions(earlier.select(*HISTORY_COLUMNS), read_history(spark, source_dir), taken_at)


def history_schema_change(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Merge a run into a history stored in an older layout; dropped and retyped columns are warned of."""
    stored = spark.read.parquet(f"{source_dir.rstrip('/')}/contact_lead_history_legacy.parquet")
    hist, changes = scd2.align_schema(stored, [(f.name, f.dataType.simpleString()) for f in schemas.HISTORY.fields])
    for change in changes:
        _log.warning("stored history: %s", change)
    return R.merge_snapshot(hist, R.snapshot_for(sources(spark, source_dir), hist, run_ts, tenants), run_ts, tenants)


def history_repair(spark, source_dir, run_ts=RUN_TS, store_root: str | None = None) -> DataFrame:
    """Repair a damaged history so that its audits pass again; it is published only if they do."""
    store = HistoryStore(spark, _fresh_root(spark, "repair", store_root))
    return R.repair(read_history(spark, source_dir), store, run_ts).history


def history_erasure(spark, source_dir, run_ts=RUN_TS, store_root: str | None = None, name: str | None = None) -> DataFrame:
    """The history without the personal data of deleted contacts and leads, moved to a store that never held them.

    The catalog ``name``, if given, shows the erased history once it is complete.
    """
    store = HistoryStore(spark, _fresh_root(spark, "erased", store_root), view=name)
    return move_erased(read_history(spark, source_dir), read_source(spark, source_dir, "contacts"), read_source(spark, source_dir, "leads"), store, run_ts)


# ----------------------------------------------------------------------------- audits

def audit_duplicate_current(spark, source_dir) -> DataFrame:
    """Keys with more than one open row."""
    return A.duplicate_current(read_history(spark, source_dir))


def audit_matched_and_unmatched(spark, source_dir) -> DataFrame:
    """Contacts open both as a placeholder and in a pair row."""
    return A.matched_and_unmatched(read_history(spark, source_dir))


def audit_duplicate_first_match(spark, source_dir) -> DataFrame:
    """Keys with more than one open first-match row."""
    return A.duplicate_first_match(read_history(spark, source_dir))


def audit_first_match_per_contact(spark, source_dir) -> DataFrame:
    """Contacts with more than one open first-match row, whatever the leads."""
    return A.duplicate_first_match(read_history(spark, source_dir), keys=("business_id", "contact_id"))


def audit_report(spark, source_dir) -> DataFrame:
    """The three blocking audits with their violation counts."""
    return A.audit_report(read_history(spark, source_dir))


# ----------------------------------------------------------------------------- catalog views

def _history_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/contact_lead_history.parquet".replace("`", "")


def _typed_history_sql(path: str, where: str) -> str:
    cols = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.HISTORY.fields)
    return f"SELECT {cols} FROM parquet.`{path}` WHERE {where}"


def view_scan(spark, source_dir, business: str | None = None, view: str = "open_history_of_tenant") -> DataFrame:
    """A catalog view of one tenant's open rows; defaults to the tenant with most open rows."""
    if business is None:
        top = (scd2.current(read_history(spark, source_dir)).groupBy("business_id").count()
               .orderBy(F.col("count").desc(), F.col("business_id")).first())
        business = top["business_id"] if top else "none"
    R.validate_tenants([business])
    return create_view(spark, view, _typed_history_sql(
        _history_path(source_dir), f"valid_to IS NULL AND business_id = '{business}'"))


def tenant_views(spark, source_dir, prefix: str = "contact_lead_history") -> DataFrame:
    """Create or replace one catalog view per tenant over the shared history; rows per view.

    The tenant list is the set of business ids in the history (one small row per tenant);
    values unsafe in a view name are rejected before any view is created. Rows are counted through a limited
    number of views at a time, so no query grows with the number of tenants.
    """
    hist = read_history(spark, source_dir)
    tenants = [r["business_id"] for r in hist.select("business_id").distinct().collect()]
    R.validate_tenants(tenants)
    path = _history_path(source_dir)
    for t in tenants:
        create_view(spark, R.tenant_view_name(t, prefix), _typed_history_sql(path, f"business_id = '{t}'"))
    counts = scratch_path(spark, "view-rows")
    for i in range(0, len(tenants), VIEWS_AT_ONCE):
        counted = " UNION ALL ".join(f"SELECT '{t}' AS business_id, count(*) AS rows FROM {R.tenant_view_name(t, prefix)}"
                                     for t in tenants[i:i + VIEWS_AT_ONCE])
        spark.sql(counted).coalesce(1).write.mode("append").parquet(counts)
    columns = "business_id string, rows bigint"
    return spark.read.schema(columns).parquet(counts) if tenants else spark.createDataFrame([], columns)


# ----------------------------------------------------------------------------- refresh jobs

def _refresh(spark, source_dir, run_ts, tenants, store_root, history=None) -> DataFrame:
    store = HistoryStore(spark, _fresh_root(spark, "contact_lead_history", store_root))
    if history is None and not store.published():  # later runs continue the store's own history
        history = read_history(spark, source_dir)
    return R.refresh(sources(spark, source_dir), history, store, run_ts, tenants).history


def published_history(spark, source_dir, start="2024-12-29 13:00:00", end="2024-12-31 13:00:00", tenants=None,
                      store_root: str | None = None, name: str = "modelling.contact_lead_history") -> DataFrame:
    """What a reader of the history's catalog name gets after daily audited refreshes that build on each other.

    The name is set up anew on every call, so it outlasts the session. A run that fails its audits is reported in the log
    and in the store, and readers keep the history of the run before it.
    """
    create_database(spark, name.split(".")[0])
    store = HistoryStore(spark, _fresh_root(spark, "published", store_root), view=name)
    store.show_published()
    try:
        R.backfill(sources(spark, source_dir), store, start, end, tenants, audited=True)
    except A.AuditFailed as failed:
        _log.warning("the last run was not published: %s", failed)
    return spark.table(name)


def contact_lead_refresh_pair_scope(spark, source_dir, run_ts=RUN_TS, tenants=None,
                                    store_root: str | None = None) -> DataFrame:
    """Daily refresh carrying only pairs that once matched; returns the written history."""
    return _refresh(spark, source_dir, run_ts, tenants, store_root)


def contact_lead_first_load(spark, source_dir, run_ts=RUN_TS, tenants=None,
                            store_root: str | None = None) -> DataFrame:
    """First run on an empty history; returns the written initial history."""
    return _refresh(spark, source_dir, run_ts, tenants, store_root, history=cl.empty_history(spark))


def default_refresh_tenants(spark, source_dir) -> list[str]:
    """The business with most contacts plus the smallest one that has contacts."""
    counts = read_source(spark, source_dir, "contacts").groupBy("business_id").count()
    big = counts.orderBy(F.col("count").desc(), "business_id").first()
    small = counts.orderBy(F.col("count").asc(), "business_id").first()
    return sorted({big["business_id"], small["business_id"]})


def tenant_refresh(spark, source_dir, run_ts=RUN_TS, tenants: Sequence[str] | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Refresh only the listed tenants; other tenants' rows come back exactly as stored."""
    tenants = tenants if tenants is not None else default_refresh_tenants(spark, source_dir)
    R.validate_tenants(tenants, required=True)
    return _refresh(spark, source_dir, run_ts, tenants, store_root)


def contact_lead_backfill(spark, source_dir, start="2024-12-01 13:00:00", end="2024-12-31 13:00:00",
                          tenants=None, store_root: str | None = None) -> DataFrame:
    """Rebuild the history from ``start`` as one dated snapshot per day would leave it; returns the final history."""
    store = HistoryStore(spark, _fresh_root(spark, "backfill", store_root))
    version = R.backfill_at_once(sources(spark, source_dir), store, start, end, tenants)
    return store.read_version(version) if version else cl.empty_history(spark)


def backfill_resume(spark, source_dir, start="2024-12-01 13:00:00", end="2024-12-31 13:00:00",
                    stop="2024-12-15 13:00:00", tenants=None,
                    store_root: str | None = None) -> DataFrame:
    """A backfill that halts after ``stop`` and is restarted from its committed history."""
    root = _fresh_root(spark, "backfill", store_root)
    R.backfill_by_run(sources(spark, source_dir), HistoryStore(spark, root), start, end, tenants, stop_after=stop)
    store = HistoryStore(spark, root)
    version = R.backfill_by_run(sources(spark, source_dir), store, start, end, tenants)
    return store.read_version(version) if version else cl.empty_history(spark)


def history_restate(spark, source_dir, since="2024-12-15 13:00:00", end="2024-12-31 13:00:00",
                    tenants=None, store_root: str | None = None) -> DataFrame:
    """Discard the stored history from ``since`` and rebuild it from dated snapshots."""
    store = HistoryStore(spark, _fresh_root(spark, "restate", store_root))
    version = R.restate_and_rebuild(sources(spark, source_dir), read_history(spark, source_dir), store, since, end, tenants)
    return store.read_version(version)
