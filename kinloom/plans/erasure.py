"""Erase the personal data of people who are gone from every version of a history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.sources.history_store import HistoryStore

CONTACT_DATA = ["contact_email", "contact_phone", "contact_mobile", "contact_first_name", "contact_last_name", "contact_name"]
LEAD_DATA = ["lead_email", "lead_phone", "lead_name"]


def erase_gone(history: DataFrame, contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Every row of ``history``, without the personal data of contacts and leads that are gone.

    A contact is gone if ``contacts`` lacks its id, a lead if ``leads`` lacks it or has it as deleted only. Each side is judged by
    itself. Ids, flags, dates and validity stay, so keys, audits and counts do too. The ids of those gone are
    found first; they are few as a rule, and the wide history is then joined with them only.
    """
    for column, known, data in (("contact_id", contacts, CONTACT_DATA), ("lead_id", leads.where("deleted_at IS NULL"), LEAD_DATA)):
        ids = history.select(column).where(F.col(column).isNotNull()).distinct()
        gone = ids.join(known.select(F.col("id").alias(column)), column, "left_anti").withColumn("_gone", F.lit(True))
        kept = {c: F.when(F.col("_gone").isNull(), F.col(c)) for c in data}
        history = history.join(gone, column, "left").withColumns(kept).select(history.columns)
    return history


def move_erased(history: DataFrame, contacts: DataFrame, leads: DataFrame, store: HistoryStore, run_ts) -> DataFrame:
    """Write the erased history to an empty store and publish it there; returns it as stored.

    Earlier versions in a store would keep the erased values, so the history moves: once the new store is published, its name
    shows the erased history, and the old store's folder can be deleted as a whole by whoever owns it.
    """
    if store.published():
        raise ValueError(f"{store.root} has versions that would keep the erased values; give an empty folder")
    version = store.write(erase_gone(history, contacts, leads), run_ts)
    store.publish(version)
    return store.read_version(version)
