"""The contact/lead domain: invoices, cleaning, linking, first-touch attribution, snapshot.

Every function takes and returns DataFrames; nothing is collected. All tenants run in one job:
``business_id`` is part of every join, aggregation and window key, so tenants never mix and a
tenant filter is pushed down to each scan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinloom import schemas
from kinloom.functions.text import clean_digits, clean_text, full_name, surrogate_key
from kinloom.operators.linkage import ExactRule, SuffixRule, evaluate_rules, first_by, first_linked, link, spanning_links
from kinloom.session import ts_literal, written

DEFAULT_RUN_TS = "2024-12-31 13:00:00"

# Invoice eligibility values (exact, case- and space-sensitive).
ELIGIBLE_STATUSES = ["paid", "authorised", "delivered", "completed", "processing", "open", "closed"]
ELIGIBLE_SOURCES = ["invoices", "orders"]
ELIGIBLE_INTEGRATIONS = ["csv"]

# The four linking rules, each producing its flag column of the snapshot.
RULES = [
    ExactRule("contact_email_match", left=["email"], right="lead_email"),
    ExactRule("contact_name_match",
              left=["contact_name", "concat(contact_first_name, ' ', contact_last_name)"],
              right="lead_name"),
    SuffixRule("contact_phone_match", left="phone", right="lead_phone", min_len=5, trunk="04"),
    SuffixRule("contact_mobile_match", left="mobile", right="lead_phone", min_len=5, trunk="04"),
]
RULE_FLAGS = [r.name for r in RULES]


def tenant_filter(column: str, tenants: Sequence[str] | None) -> Column:
    """Keep the listed tenants; ``None`` keeps every tenant."""
    if tenants is None:
        return F.lit(True)
    return F.col(column).isin(list(tenants))


def any_flag(*flags: str) -> Column:
    names = flags or tuple(RULE_FLAGS)
    cond = F.lit(False)
    for f in names:
        cond = cond | F.coalesce(F.col(f), F.lit(False))
    return cond


# ----------------------------------------------------------------------------- invoices

def eligible_invoices(invoices: DataFrame, businesses: DataFrame, run_ts=DEFAULT_RUN_TS,
                      tenants: Sequence[str] | None = None) -> DataFrame:
    """Invoice rows that count towards a first invoice date at ``run_ts``.

    The business is found by its older id (NULL never matches); the row must have been updated
    no later than ``run_ts``; and its status, source or integration must be one of the counted
    values. Repeated rows stay repeated.
    """
    biz = (businesses.where(F.col("mongo_id").isNotNull() & tenant_filter("id", tenants))
                     .select(F.col("id").alias("business_id"), F.col("mongo_id").alias("business_mongo_id")))
    counted = (F.col("status").isin(ELIGIBLE_STATUSES) | F.col("source").isin(ELIGIBLE_SOURCES)
               | F.col("integration").isin(ELIGIBLE_INTEGRATIONS))
    inv = invoices.where(F.col("updated_at").isNotNull() & (F.col("updated_at") <= ts_literal(run_ts)) & counted)
    return (inv.join(biz, "business_mongo_id", "inner")
               .select("id", "business_id", "contact_id", "date", "updated_at", "status", "source", "integration"))


def first_invoice_dates(invoices: DataFrame, businesses: DataFrame, run_ts=DEFAULT_RUN_TS,
                        tenants: Sequence[str] | None = None) -> DataFrame:
    """Earliest eligible invoice date per (business_id, contact_id); NULL contact is a group."""
    return (eligible_invoices(invoices, businesses, run_ts, tenants)
            .groupBy("business_id", "contact_id").agg(F.min("date").alias("first_invoice_date")))


# ----------------------------------------------------------------------------- cleaning

def clean_contacts(contacts: DataFrame, first_invoices: DataFrame,
                   tenants: Sequence[str] | None = None) -> DataFrame:
    """Every contact of the tenants with cleaned text and digits and its first invoice date."""
    c = contacts.where(tenant_filter("business_id", tenants)).select(
        "business_id",
        F.col("id").alias("contact_id"),
        clean_text("email").alias("email"),
        clean_text("name").alias("contact_name"),
        clean_text("first_name").alias("contact_first_name"),
        clean_text("last_name").alias("contact_last_name"),
        clean_digits("phone").alias("phone"),
        clean_digits("mobile").alias("mobile"),
        F.col("created_at").alias("contact_created_at"),
    )
    fid = first_invoices.where(F.col("contact_id").isNotNull())
    return c.join(fid, ["business_id", "contact_id"], "left")


def clean_leads(leads: DataFrame, tenants: Sequence[str] | None = None, keep_deleted: bool = False) -> DataFrame:
    """Live leads (no ``deleted_at``) of the tenants with cleaned email, name and phone.

    ``keep_deleted`` keeps every lead and adds ``lead_deleted_at`` (for point-in-time runs).
    """
    live = F.lit(True) if keep_deleted else F.col("deleted_at").isNull()
    extra = [F.col("deleted_at").alias("lead_deleted_at")] if keep_deleted else []
    return (leads.where(tenant_filter("business_id", tenants) & live)
                 .select("business_id",
                         F.col("id").alias("lead_id"),
                         clean_text("email").alias("email"),
                         clean_text("name").alias("lead_name"),
                         clean_digits("phone").alias("phone"),
                         F.col("type").alias("lead_type"),
                         F.col("created_at").alias("lead_created_at"),
                         *extra))


# ----------------------------------------------------------------------------- linking

def _lead_side(leads: DataFrame) -> DataFrame:
    return leads.withColumnRenamed("email", "lead_email").withColumnRenamed("phone", "lead_phone")


def link_pairs(contacts: DataFrame, leads: DataFrame, rules=None,
               right_payload: Sequence[str] = (), left_payload: Sequence[str] = ()) -> DataFrame:
    """Contact-lead pairs of one business satisfying any rule, one FALSE/TRUE flag per rule."""
    rules = rules or RULES
    pairs = link(contacts, _lead_side(leads), rules, by=["business_id"], left_id="contact_id",
                 right_id="lead_id", right_payload=right_payload, left_payload=left_payload)
    return pairs.select("business_id", "contact_id", "lead_id", *left_payload, *right_payload, *[r.name for r in rules])


def match_rule(contacts: DataFrame, leads: DataFrame, flag: str) -> DataFrame:
    """Pairs satisfying one rule only (linked with that rule alone, not filtered afterwards)."""
    rule = next(r for r in RULES if r.name == flag)
    return link_pairs(contacts, leads, [rule]).select("business_id", "contact_id", "lead_id")


def first_match(pairs_with_created: DataFrame) -> DataFrame:
    """Flag each contact's earliest matching lead (NULL creation last, then smaller lead_id)."""
    return first_by(pairs_with_created, per=["business_id", "contact_id"], order=["lead_created_at"],
                    pick="lead_id", flag="contact_lead_first_match")


def linked_with_first(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """link_pairs plus lead_created_at and the flag of first_match. The pairs, which hold ids only, are stored and linked once."""
    pairs = link(contacts, _lead_side(leads), RULES, by=["business_id"], left_id="contact_id", right_id="lead_id",
                 right_payload=["lead_created_at"], first=("contact_lead_first_match", "lead_created_at"))
    return written(pairs.select("business_id", "contact_id", "lead_id", "lead_created_at", *RULE_FLAGS, "contact_lead_first_match"), "links")


def first_leads(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Each linked contact with its first invoice date and its earliest matching lead; other pairs are not formed."""
    return first_linked(contacts, _lead_side(leads), RULES, ["business_id"], "contact_id", "lead_id", "lead_created_at",
                        left_payload=["first_invoice_date"], right_payload=["lead_type"])


def connecting_pairs(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Linked pairs that connect the same contacts and leads as all of them, and name each linked one."""
    return spanning_links(contacts, _lead_side(leads), RULES, ["business_id"], "contact_id", "lead_id")


# ----------------------------------------------------------------------------- snapshot

def ever_matched(history: DataFrame) -> DataFrame:
    """History rows, any version, with any of the four match flags TRUE."""
    return history.where(any_flag(*schemas.FLAGS))


def first_matched_contacts(history: DataFrame) -> DataFrame:
    """Contact ids that were ever some lead's first match in any history version."""
    return history.where(F.coalesce(F.col("contact_lead_first_match"), F.lit(False))).select("contact_id").distinct()


def unmatched_contacts(contacts: DataFrame, leads: DataFrame, pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Contacts needing a placeholder: business has a live lead, no current match, never first."""
    with_leads = leads.select("business_id").distinct()
    return (contacts.join(with_leads, "business_id", "left_semi")
                    .join(pairs.select("contact_id").distinct(), "contact_id", "left_anti")
                    .join(first_matched_contacts(history), "contact_id", "left_anti"))


def _ever_pairs(history: DataFrame) -> DataFrame:
    """The contact-lead keys that matched in any version."""
    return ever_matched(history).where(F.col("lead_id").isNotNull()).select("contact_id", "lead_id").distinct()


def carried_pairs(contacts: DataFrame, leads: DataFrame, history: DataFrame,
                  contact_cols: Sequence[str] = (), lead_cols: Sequence[str] = ()) -> DataFrame:
    """Pairs that ever matched and whose contact and live lead still exist.

    ``contact_cols`` and ``lead_cols`` are carried along.
    """
    return (_ever_pairs(history).join(leads.select("business_id", "lead_id", *lead_cols), "lead_id")
            .join(contacts.select("business_id", "contact_id", *contact_cols), ["business_id", "contact_id"])
            .select("business_id", "contact_id", "lead_id", *contact_cols, *lead_cols))


def _snapshot_text(c: str) -> Column:
    return F.col(c).cast("string").alias(c)


CONTACT_ATTRS = ["contact_email", "contact_phone", "contact_mobile", "contact_first_name", "contact_last_name",
                 "contact_name", "first_invoice_date"]
LEAD_ATTRS = ["lead_type", "lead_email", "lead_phone", "lead_name"]


def contact_lead_snapshot(contacts: DataFrame, leads: DataFrame, history: DataFrame,
                          linked: DataFrame | None = None) -> DataFrame:
    """The keyed 20-column snapshot: pair rows (current or carried) and placeholder rows.

    ``contacts`` and ``leads`` are the cleaned tables of the run's tenants. ``linked`` may pass
    precomputed current pairs (link_pairs flags plus contact_lead_first_match).

    All current matches are in it, with their contact's and lead's attributes. Of the carried pairs only those that no longer
    match are added. The rules tell them from their own attributes, so they are not looked up among the current matches.
    """
    if linked is None:
        linked = written(linked_with_first(contacts, leads), "first-matches")
    flags = ["contact_lead_first_match", *RULE_FLAGS]
    key = ["business_id", "contact_id", "lead_id"]
    linked = linked.select(*key, *flags)
    contact_attrs = contacts.select(
        "business_id", "contact_id", F.col("email").alias("contact_email"),
        F.col("phone").alias("contact_phone"), F.col("mobile").alias("contact_mobile"),
        "contact_first_name", "contact_last_name", "contact_name",
        F.date_format("first_invoice_date", "yyyy-MM-dd").alias("first_invoice_date"))
    lead_attrs = leads.select("business_id", "lead_id", "lead_type", F.col("email").alias("lead_email"),
                              F.col("phone").alias("lead_phone"), "lead_name")
    carried = carried_pairs(contact_attrs, lead_attrs, history, CONTACT_ATTRS, LEAD_ATTRS)
    compared = {c: f"contact_{c}" for c in ("email", "phone", "mobile")}
    gone = evaluate_rules(carried, RULES, compared).where(~any_flag()).withColumn("contact_lead_first_match", F.lit(False))
    matched = linked.join(contact_attrs, ["business_id", "contact_id"]).join(lead_attrs, ["business_id", "lead_id"])
    pair_rows = (matched.unionByName(gone)
                 .withColumn("surrogate_id", surrogate_key("business_id", "contact_id", "lead_id")))
    placeholders = (unmatched_contacts(contacts, leads, linked, history).select("business_id", "contact_id")
                    .join(contact_attrs, ["business_id", "contact_id"], "inner")
                    .withColumn("surrogate_id", surrogate_key("business_id", "contact_id", F.lit("")))
                    .select("*", *[F.lit(None).cast("string").alias(c)
                                   for c in ["lead_id", "lead_type", "lead_email", "lead_phone", "lead_name"]],
                            *[F.lit(None).cast("boolean").alias(c) for c in schemas.SNAPSHOT_BOOL]))
    cols = [_snapshot_text(c) for c in schemas.SNAPSHOT_TEXT] + \
           [F.col(c).cast("boolean").alias(c) for c in schemas.SNAPSHOT_BOOL]
    return pair_rows.select(*cols).unionByName(placeholders.select(*cols))


def empty_history(spark) -> DataFrame:
    """A typed empty history, for a first load."""
    return spark.createDataFrame([], schemas.HISTORY)
