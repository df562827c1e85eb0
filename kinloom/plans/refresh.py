"""The contact/lead history refresh: snapshot, type-2 merge, audits, publish; plus backfill and restate.

One refresh is a single Spark job per step with every tenant of the run together. The rows that are open after
it and those it closed are written to a new version folder, the three blocking audits run on the written rows,
and the version is published only when all of them pass. Intermediate tables hold contact details; they are deleted
when a run ends, also when it fails.
"""

from __future__ import annotations

import datetime as _dt
import re
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinloom import schemas
from kinloom.functions.text import surrogate_key
from kinloom.operators import scd2
from kinloom.operators.audits import AuditFailed, audit_report, blocking_failures
from kinloom.plans import contact_leads as cl
from kinloom.plans.timeline import Timeline, continued
from kinloom.session import delete_scratch, to_datetime, ts_literal
from kinloom.sources.history_store import HistoryStore

_TENANT = re.compile(r"^[A-Za-z0-9][A-Za-z0-9_-]*$")


def validate_tenants(tenants: Sequence[str] | None, required: bool = False) -> list[str] | None:
    """Reject empty tenant values and values unsafe in a table or view name."""
    if tenants is None:
        if required:
            raise ValueError("a non-empty list of tenants is required")
        return None
    tenants = list(tenants)
    if required and not tenants:
        raise ValueError("a non-empty list of tenants is required")
    for t in tenants:
        if not isinstance(t, str) or not _TENANT.match(t):
            raise ValueError(f"unsafe or empty tenant value: {t!r}")
    names = [tenant_view_name(t) for t in tenants]
    if len(set(names)) != len(names):
        raise ValueError("tenant values collide as view names")
    return tenants


def tenant_view_name(tenant: str, prefix: str = "contact_lead_history") -> str:
    """The per-tenant view name: hyphens become underscores; other unsafe text is rejected."""
    if not isinstance(tenant, str) or not _TENANT.match(tenant):
        raise ValueError(f"unsafe or empty tenant value: {tenant!r}")
    return f"{prefix}_{tenant.replace('-', '_')}"


@dataclass
class Sources:
    """Raw source tables; ``as_of`` restricts them to what existed at a run time."""

    businesses: DataFrame
    contacts: DataFrame
    leads: DataFrame
    invoices: DataFrame

    def cleaned(self, run_ts, tenants=None, as_of: bool = False):
        contacts, leads = self.contacts, self.leads
        if as_of:
            t = ts_literal(run_ts)
            contacts = contacts.where(F.col("created_at") <= t)
            leads = (leads.where(F.col("created_at").isNull() | (F.col("created_at") <= t))
                          .withColumn("deleted_at", F.when(F.col("deleted_at") > t, F.lit(None))
                                      .otherwise(F.col("deleted_at"))))
        fid = cl.first_invoice_dates(self.invoices, self.businesses, run_ts, tenants)
        return cl.clean_contacts(contacts, fid, tenants), cl.clean_leads(leads, tenants)


def snapshot_for(sources: Sources, history: DataFrame, run_ts, tenants=None,
                 as_of: bool = False) -> DataFrame:
    contacts, leads = sources.cleaned(run_ts, tenants, as_of)
    return cl.contact_lead_snapshot(contacts, leads, history)


def merge_snapshot(history: DataFrame, snapshot: DataFrame, run_ts, tenants=None, check_time: bool = True) -> DataFrame:
    in_run = cl.tenant_filter("business_id", tenants)
    return scd2.merge(history, snapshot, schemas.KEY, schemas.TRACKED, run_ts, in_run, True, check_time)


def _materialized(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class RefreshResult:
    version: str
    published: bool
    failures: list = field(default_factory=list)
    history: DataFrame | None = None


@contextmanager
def _scratch(store: HistoryStore):
    """A folder for one run's intermediate tables, deleted in the end whatever happens."""
    folder = store.scratch()
    try:
        yield folder
    finally:
        delete_scratch(store.spark, folder)


def refresh(sources: Sources, history: DataFrame | None, store: HistoryStore, run_ts, tenants=None, raise_on_failure: bool = False) -> RefreshResult:
    """Snapshot at ``run_ts``, merge into ``history``, write a new version, audit, publish if clean.

    Without ``history`` the run continues what the store published last, and writes no row that was closed before.
    """
    tenants = validate_tenants(tenants)
    known = store.read_published() if history is None else history
    # The cleaned inputs and the current matches feed several parts of the snapshot; writing
    # them once to the store's scratch folder keeps the sources from being rescanned and
    # relinked for each part, and cuts the lineage a lost executor would replay.
    with _scratch(store) as scratch:
        contacts, leads = sources.cleaned(run_ts, tenants)
        contacts = _materialized(contacts, f"{scratch}/contacts")
        leads = _materialized(leads, f"{scratch}/leads")
        linked = _materialized(cl.linked_with_first(contacts, leads), f"{scratch}/linked")
        snap = cl.contact_lead_snapshot(contacts, leads, known, linked=linked)
        if history is None:
            scd2.check_run_time(known, run_ts)
            version = store.write_run(merge_snapshot(scd2.current(known), snap, run_ts, tenants, check_time=False), run_ts)
        else:
            version = store.write(merge_snapshot(known, snap, run_ts, tenants), run_ts)
    failures = _publish_if_clean(store, version)
    if failures and raise_on_failure:
        raise AuditFailed(failures)
    return RefreshResult(version, not failures, failures, store.read_version(version))


def _publish_if_clean(store: HistoryStore, version: str) -> list:
    failures = blocking_failures(audit_report(store.read_open(version)))
    if failures:
        store.reject(version, failures)
    else:
        store.publish(version)
    return failures


def repaired(history: DataFrame) -> DataFrame:
    """The history without overlapping versions, and without placeholders of contacts that have open pairs.

    Such a placeholder ends when the first of these pairs opened, and goes if it was not open before that.
    Row keys are computed anew from the ids.
    """
    is_open = F.col("valid_to").isNull()
    of_contact = Window.partitionBy("business_id", "contact_id")
    paired = F.min(F.when(is_open & F.col("lead_id").isNotNull(), F.col("valid_from"))).over(of_contact)
    placeholder = is_open & F.col("lead_id").isNull()
    return (scd2.without_overlaps(history, ["business_id", "contact_id", "lead_id"])
            .withColumn("_paired", paired)
            .withColumn("valid_to", F.when(placeholder, F.col("_paired")).otherwise(F.col("valid_to")))
            .where("valid_to IS NULL OR valid_to > valid_from")
            .withColumn(schemas.KEY, surrogate_key("business_id", "contact_id", F.coalesce("lead_id", F.lit(""))))
            .select(*history.columns))


def repair(history: DataFrame, store: HistoryStore, run_ts) -> RefreshResult:
    """Write the repaired history as a new version and publish it if its blocking audits pass."""
    version = store.write(repaired(history), run_ts)
    failures = _publish_if_clean(store, version)
    return RefreshResult(version, not failures, failures, store.read_version(version))


def run_times(start, end, step: _dt.timedelta = _dt.timedelta(days=1)) -> list[_dt.datetime]:
    """start, start + step, ... up to and including end."""
    t, stop, out = to_datetime(start), to_datetime(end), []
    while t <= stop:
        out.append(t)
        t += step
    return out


class DatedSources:
    """Sources prepared once for many point-in-time runs.

    Text values are current throughout, so cleaning and linking do not depend on the run time:
    contacts, every lead (deleted ones included) and all their pairs are cleaned and linked
    once and written to ``folder``. A run at ``t`` then only filters by existence (contact
    created by ``t``; lead created by ``t`` or undated, and not deleted by ``t``), recomputes
    first invoice dates from invoices updated by ``t`` and re-ranks the first matches.
    """

    def __init__(self, sources: Sources, folder: str, last_run, tenants=None):
        spark = sources.contacts.sparkSession
        contacts = cl.clean_contacts(sources.contacts, spark.createDataFrame(
            [], "business_id string, contact_id string, first_invoice_date date"), tenants).drop("first_invoice_date")
        leads = cl.clean_leads(sources.leads, tenants, keep_deleted=True)
        pairs = (cl.link_pairs(contacts, leads, right_payload=["lead_created_at", "lead_deleted_at"])
                   .join(contacts.select("business_id", "contact_id", "contact_created_at"),
                         ["business_id", "contact_id"]))
        invoices = cl.eligible_invoices(sources.invoices, sources.businesses, last_run, tenants).select(
            "business_id", "contact_id", "date", "updated_at")
        self.spark = spark
        self.tables = {}
        for name, df in (("contacts", contacts), ("leads", leads), ("pairs", pairs), ("invoices", invoices)):
            path = f"{folder}/{name}"
            df.write.mode("errorifexists").parquet(path)
            self.tables[name] = spark.read.parquet(path)

    def at(self, t):
        """(cleaned contacts with first invoice dates, live leads, current pairs with first flag) at t."""
        ts = ts_literal(t)
        lead_live = ((F.col("lead_created_at").isNull() | (F.col("lead_created_at") <= ts))
                     & (F.col("lead_deleted_at").isNull() | (F.col("lead_deleted_at") > ts)))
        fid = (self.tables["invoices"].where(F.col("updated_at") <= ts)
               .groupBy("business_id", "contact_id").agg(F.min("date").alias("first_invoice_date")))
        contacts = (self.tables["contacts"].where(F.col("contact_created_at") <= ts)
                    .join(fid, ["business_id", "contact_id"], "left"))
        leads = self.tables["leads"].where(lead_live).drop("lead_deleted_at")
        pairs = self.tables["pairs"].where((F.col("contact_created_at") <= ts) & lead_live)
        linked = cl.first_match(pairs.drop("lead_deleted_at", "contact_created_at"))
        return contacts, leads, linked


def _dated_snapshot(dated: DatedSources, history: DataFrame, t) -> DataFrame:
    contacts, leads, linked = dated.at(t)
    return cl.contact_lead_snapshot(contacts, leads, history, linked=linked)


def _due(store: HistoryStore, start, end) -> list[_dt.datetime]:
    """Run times after the latest committed one; a run before it that was never committed is an error.

    A history written as a whole covers all run times up to its own.
    """
    latest = store.latest_committed()
    if latest is None:
        return run_times(start, end)
    done = {t for t, _ in store.versions()}
    whole = max((t for t, v in store.versions() if v.startswith("all=")), default=_dt.datetime.min)
    late = [t for t in run_times(start, end) if whole < t < latest[0] and t not in done]
    if late:
        raise ValueError(f"run time {late[0]} lies before the latest committed run, {latest[0]}; restate the history instead")
    return [t for t in run_times(start, end) if t > latest[0]]


def backfill(sources: Sources, store: HistoryStore, start, end, tenants=None,
             history: DataFrame | None = None, stop_after=None, audited: bool = False,
             on_commit: Callable[[_dt.datetime, str], None] | None = None) -> str | None:
    """Fold one dated snapshot per run time into the history, strictly in time order.

    Every run reads the sources as they stood at its run time and the history committed by the
    previous run, and commits its result as a new version folder before the next run starts, so
    lineage never grows across runs and a restart resumes from the latest committed run. Committed
    runs are skipped; a run time before the latest committed one that was never committed is an error.
    With ``audited``, a run whose history fails a blocking audit is rejected and ends the backfill. ``stop_after`` halts
    after that run time (to test a resume). Returns the last committed version.
    """
    tenants = validate_tenants(tenants)
    version = store.published()
    todo = _due(store, start, end)
    if stop_after is not None:
        todo = [t for t in todo if t <= to_datetime(stop_after)]
    if not todo:
        return version
    with _scratch(store) as scratch:
        dated = DatedSources(sources, scratch, todo[-1], tenants)
        for t in todo:
            if version is None and history is not None:
                version = store.write(merge_snapshot(history, _dated_snapshot(dated, history, t), t, tenants, check_time=False), t)
            else:
                known = store.read_published()
                snap = _dated_snapshot(dated, known, t)
                version = store.write_run(merge_snapshot(scd2.current(known), snap, t, tenants, check_time=False), t)
            failures = blocking_failures(audit_report(store.read_open(version))) if audited else []
            if failures:
                store.reject(version, failures)
                raise AuditFailed(failures)
            store.publish(version)
            if on_commit:
                on_commit(t, version)
    return version


def write_runs_at_once(sources: Sources, store: HistoryStore, history: DataFrame | None, times: Sequence[_dt.datetime], tenants=None) -> str:
    """Write and publish the history that daily runs at ``times`` would leave after ``history``, in one pass.

    It equals folding one dated snapshot per run (``backfill``) but links once and writes one version.
    """
    tenants = validate_tenants(tenants)
    with _scratch(store) as scratch:
        line = Timeline(sources, times, tenants)
        pairs = _materialized(line.pairs(), f"{scratch}/pairs")
        versions = line.versions(pairs, history)
        if history is not None:
            versions = continued(history, _materialized(versions, f"{scratch}/versions"), times[0], tenants)
        version = store.write(versions, times[-1])
    store.publish(version)
    return version


def backfill_at_once(sources: Sources, store: HistoryStore, start, end, tenants=None) -> str | None:
    """Bring the store's history up to ``end`` in one pass; returns the published version."""
    times = _due(store, start, end)
    if not times:
        return store.published()
    return write_runs_at_once(sources, store, store.read_published() if store.published() else None, times, tenants)


def backfill_by_run(sources: Sources, store: HistoryStore, start, end, tenants=None, stop_after=None) -> str | None:
    """``backfill`` with the changes of all runs found in one pass; each run is still committed by itself, in time order.

    A restart finds the latest committed run and works out the rest from the history that it left.
    """
    tenants = validate_tenants(tenants)
    version = store.published()
    todo = [t for t in _due(store, start, end) if stop_after is None or t <= to_datetime(stop_after)]
    if not todo:
        return version
    known = store.read_published() if version else None
    with _scratch(store) as scratch:
        line = Timeline(sources, todo, tenants)
        found = _materialized(line.versions(_materialized(line.pairs(), f"{scratch}/pairs"), known), f"{scratch}/versions")
        if known is not None:
            found = _materialized(continued(scd2.current(known), found, todo[0], tenants), f"{scratch}/continued")
        for t in todo:
            version = store.write_run(scd2.changed_by(found, t), t)
            store.publish(version)
    return version


def restate_and_rebuild(sources: Sources, history: DataFrame, store: HistoryStore, since, end, tenants=None) -> str:
    """Discard the run's history from ``since`` and rebuild it from dated snapshots up to ``end``.

    The stored history that readers see is replaced only after the whole rebuild.
    """
    tenants = validate_tenants(tenants)
    base = scd2.restate(history, since, cl.tenant_filter("business_id", tenants))
    times = run_times(since, end) if since is not None else []
    if times:
        return write_runs_at_once(sources, store, base, times, tenants)
    version = store.write(base, end)
    store.publish(version)
    return version
