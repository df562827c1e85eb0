"""Stored links between contacts and leads, brought up to date without linking everything again.

A stored state is a folder with three tables: the linked pairs with their flags, and for every contact and lead a digest of
the values that linking compares. The next state links only contacts and leads that are new or whose digest
changed; pairs of unchanged ones are taken over as stored. No contact details are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.plans import contact_leads as cl
from kinloom.session import written

PAIR = ["business_id", "contact_id", "lead_id"]
COMPARED = {"contact_id": ["email", "contact_name", "contact_first_name", "contact_last_name", "phone", "mobile"],
            "lead_id": ["email", "lead_name", "phone"]}


def _digests(rows: DataFrame, key: str) -> DataFrame:
    values = F.to_json(F.struct(*COMPARED[key]), {"ignoreNullFields": "false"})
    return rows.select("business_id", key, F.sha2(values, 256).alias("digest"))


def _pairs(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    return cl.link_pairs(contacts, leads).select(*PAIR, *cl.RULE_FLAGS)


def _store(folder: str, pairs: DataFrame, contacts: DataFrame, leads: DataFrame) -> None:
    pairs.select(*PAIR, *cl.RULE_FLAGS).write.parquet(f"{folder}/pairs")
    _digests(contacts, "contact_id").write.parquet(f"{folder}/contact_id")
    _digests(leads, "lead_id").write.parquet(f"{folder}/lead_id")


def store_links(contacts: DataFrame, leads: DataFrame, folder: str) -> None:
    """Link all cleaned contacts and leads and store the state in a new folder."""
    _store(folder, _pairs(contacts, leads), contacts, leads)


def _changed(rows: DataFrame, key: str, before: str) -> DataFrame:
    """Ids that are new, gone or have other values than in the stored state."""
    old = rows.sparkSession.read.parquet(f"{before}/{key}").withColumnRenamed("digest", "_stored")
    both = _digests(rows, key).join(old, ["business_id", key], "full_outer")
    return written(both.where(~F.col("digest").eqNullSafe(F.col("_stored"))).select("business_id", key), f"changed-{key}")


def update_links(contacts: DataFrame, leads: DataFrame, before: str, after: str) -> DataFrame:
    """Store the links of now in the new folder ``after``, given the state in ``before``; returns what changed.

    One row per pair that only one state has ('added', 'removed') or whose flags differ ('changed'), with the flags of now,
    for removed pairs those of before. Contacts and leads must be unique by business and id.
    """
    stored = contacts.sparkSession.read.parquet(f"{before}/pairs")
    by_contact, by_lead = ["business_id", "contact_id"], ["business_id", "lead_id"]
    other_contacts, other_leads = _changed(contacts, "contact_id", before), _changed(leads, "lead_id", before)
    same = contacts.join(other_contacts, by_contact, "left_anti")
    fresh = written(_pairs(contacts.join(other_contacts, by_contact, "left_semi"), leads).unionByName(
        _pairs(same, leads.join(other_leads, by_lead, "left_semi"))), "links")
    kept = stored.join(other_contacts, by_contact, "left_anti").join(other_leads, by_lead, "left_anti")
    _store(after, kept.unionByName(fresh), contacts, leads)

    touched = stored.join(kept.select(PAIR), PAIR, "left_anti")
    was, now = F.struct(*[f"was.{f}" for f in cl.RULE_FLAGS]), F.struct(*[f"now.{f}" for f in cl.RULE_FLAGS])
    both = touched.alias("was").join(fresh.alias("now"), PAIR, "full_outer").select(
        *PAIR, F.when(F.col(f"now.{cl.RULE_FLAGS[0]}").isNotNull(), now).alias("now"), F.when(F.col(f"was.{cl.RULE_FLAGS[0]}").isNotNull(), was).alias("was"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("was").eqNullSafe(F.col("now"))).select(*PAIR, change.alias("change"), F.coalesce("now", "was").alias("_flags")).select(
        *PAIR, "change", "_flags.*")
