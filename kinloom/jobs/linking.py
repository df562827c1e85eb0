"""Runnable linking jobs over a folder of source tables (``<source_dir>/<table>.parquet``).

Each job takes ``(spark, source_dir)`` plus keyword parameters and returns a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.operators.linkage import one_to_one, rank_within
from kinloom.plans import contact_leads as cl
from kinloom.plans.suggestions import near_matches
from kinloom.sources.files import read_source

RUN_TS = cl.DEFAULT_RUN_TS


@dataclass
class Inputs:
    """The cleaned inputs of one run."""

    contacts: DataFrame
    leads: DataFrame
    first_invoices: DataFrame


def load_inputs(spark: SparkSession, source_dir: str, run_ts=RUN_TS, tenants: Sequence[str] | None = None) -> Inputs:
    """Read the sources and clean contacts (with first invoice dates) and live leads."""
    fid = cl.first_invoice_dates(read_source(spark, source_dir, "invoices"),
                                 read_source(spark, source_dir, "businesses"), run_ts, tenants)
    contacts = cl.clean_contacts(read_source(spark, source_dir, "contacts"), fid, tenants)
    leads = cl.clean_leads(read_source(spark, source_dir, "leads"), tenants)
    return Inputs(contacts, leads, fid)


def eligible_invoices(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Invoice rows that count towards first invoice dates at ``run_ts``."""
    return cl.eligible_invoices(read_source(spark, source_dir, "invoices"),
                                read_source(spark, source_dir, "businesses"), run_ts, tenants)


def first_invoice_dates(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Earliest eligible invoice date per business and contact."""
    return cl.first_invoice_dates(read_source(spark, source_dir, "invoices"),
                                  read_source(spark, source_dir, "businesses"), run_ts, tenants)


def clean_contacts(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Cleaned contacts with their first invoice date."""
    return load_inputs(spark, source_dir, run_ts, tenants).contacts


def clean_leads(spark, source_dir, tenants=None) -> DataFrame:
    """Cleaned live leads."""
    return cl.clean_leads(read_source(spark, source_dir, "leads"), tenants)


def match_email(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Pairs of contact and live lead of one business with the same non-empty cleaned email."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    return cl.match_rule(i.contacts, i.leads, "contact_email_match")


def match_name(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Pairs whose lead name equals the contact's name or its first and last name."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    return cl.match_rule(i.contacts, i.leads, "contact_name_match")


def match_phone(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Pairs whose contact phone and lead phone satisfy the suffix rule."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    return cl.match_rule(i.contacts, i.leads, "contact_phone_match")


def match_mobile(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Pairs whose contact mobile and lead phone satisfy the suffix rule."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    return cl.match_rule(i.contacts, i.leads, "contact_mobile_match")


def link_pairs(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Contact-lead pairs satisfying any rule, with one flag per rule."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    return cl.link_pairs(i.contacts, i.leads).select(
        "business_id", "contact_id", "lead_id", "contact_email_match", "contact_name_match",
        "contact_phone_match", "contact_mobile_match")


def first_match(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Each linked pair with lead_created_at and whether it is the contact's earliest match."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    return cl.linked_with_first(i.contacts, i.leads).select(
        "business_id", "contact_id", "lead_id", "lead_created_at", "contact_lead_first_match")


def lead_contact_rank(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Each linked pair ranked among its lead's contacts by first invoice date (NULLs last)."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    pairs = cl.link_pairs(i.contacts, i.leads, left_payload=["first_invoice_date"])
    ranked = rank_within(pairs, ["business_id", "lead_id"],
                         [F.col("first_invoice_date").asc_nulls_last(), F.col("contact_id").asc()],
                         "contact_first_invoice_order")
    return ranked.select("business_id", "contact_id", "lead_id", "first_invoice_date", "contact_first_invoice_order")


def contact_lead_rank(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Each linked pair with the lead's position among the contact's leads, in order of creation (NULLs last)."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    pairs = cl.link_pairs(i.contacts, i.leads, right_payload=["lead_created_at"])
    order = [F.col("lead_created_at").asc_nulls_last(), F.col("lead_id").asc()]
    return rank_within(pairs, ["business_id", "contact_id"], order, "lead_order").select(
        "business_id", "contact_id", "lead_id", "lead_created_at", "lead_order")


def one_to_one_attribution(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Each lead credited to at most one contact and each contact to at most one lead.

    A lead goes to its contact with the earliest first invoice, a contact keeps the earliest of the leads that went to it.
    """
    i = load_inputs(spark, source_dir, run_ts, tenants)
    pairs = cl.link_pairs(i.contacts, i.leads, left_payload=["first_invoice_date"], right_payload=["lead_created_at"])
    return one_to_one(pairs, ["business_id"], "contact_id", "lead_id", "first_invoice_date", "lead_created_at")


def link_suggestions(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Pairs that no rule links but whose email, name or number differ by a single character, for review by hand."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    return near_matches(i.contacts, i.leads)


def surrogate_keys(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Row keys of every linked pair and of every contact's placeholder."""
    from kinloom.functions.text import surrogate_key

    i = load_inputs(spark, source_dir, run_ts, tenants)
    pairs = cl.link_pairs(i.contacts, i.leads).select("business_id", "contact_id", "lead_id")
    holders = i.contacts.select("business_id", "contact_id", F.lit(None).cast("string").alias("lead_id"))
    return pairs.unionByName(holders).withColumn(
        "surrogate_id", surrogate_key("business_id", "contact_id", F.coalesce("lead_id", F.lit(""))))


def unmatched_contacts(spark, source_dir, run_ts=RUN_TS, tenants=None, history: DataFrame | None = None) -> DataFrame:
    """Contacts needing a placeholder, against the stored history (or ``history`` if given)."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    hist = history if history is not None else read_source(spark, source_dir, "contact_lead_history")
    pairs = cl.link_pairs(i.contacts, i.leads)
    return cl.unmatched_contacts(i.contacts, i.leads, pairs, hist).select("business_id", "contact_id")


def contact_lead_snapshot(spark, source_dir, run_ts=RUN_TS, tenants=None,
                          history: DataFrame | None = None) -> DataFrame:
    """The 20-column snapshot of one run against the stored history (or ``history``)."""
    i = load_inputs(spark, source_dir, run_ts, tenants)
    hist = history if history is not None else read_source(spark, source_dir, "contact_lead_history")
    return cl.contact_lead_snapshot(i.contacts, i.leads, hist)


def _with_current_match(spark, source_dir, run_ts, tenants) -> DataFrame:
    i = load_inputs(spark, source_dir, run_ts, tenants)
    hist = read_source(spark, source_dir, "contact_lead_history")
    carried = cl.carried_pairs(i.contacts, i.leads, hist)
    now = cl.link_pairs(i.contacts, i.leads).select(
        "business_id", "contact_id", "lead_id", F.lit(True).alias("contact_lead_match"))
    return (carried.join(now, ["business_id", "contact_id", "lead_id"], "left")
                   .withColumn("contact_lead_match", F.coalesce("contact_lead_match", F.lit(False))))


def carry_forward_pair(spark, source_dir, run_ts=RUN_TS, tenants=None) -> DataFrame:
    """Pairs that themselves matched in some history version, contact and lead still present."""
    return _with_current_match(spark, source_dir, run_ts, tenants)
