"""Fixed schemas of the source tables, the snapshot and the history."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BUSINESSES = _struct(("id", S), ("mongo_id", S), ("name", S), ("created_at", TS))

CONTACTS = _struct(
    ("id", S), ("business_id", S), ("email", S), ("name", S), ("first_name", S), ("last_name", S),
    ("phone", S), ("mobile", S), ("created_at", TS), ("updated_at", TS),
)

LEADS = _struct(
    ("id", S), ("business_id", S), ("email", S), ("name", S), ("phone", S), ("type", S),
    ("created_at", TS), ("deleted_at", TS), ("updated_at", TS),
)

INVOICES = _struct(
    ("id", T.LongType()), ("contact_id", S), ("business_mongo_id", S), ("date", T.DateType()),
    ("updated_at", TS), ("status", S), ("source", S), ("integration", S),
)

# The snapshot: 15 text columns then 5 boolean flags, in this order.
SNAPSHOT_TEXT = [
    "business_id", "contact_id", "lead_id", "lead_type", "surrogate_id", "contact_email",
    "contact_phone", "contact_mobile", "contact_first_name", "contact_last_name", "contact_name",
    "lead_email", "lead_phone", "lead_name", "first_invoice_date",
]
FLAGS = ["contact_email_match", "contact_phone_match", "contact_mobile_match", "contact_name_match"]
SNAPSHOT_BOOL = ["contact_lead_first_match", *FLAGS]
SNAPSHOT_COLUMNS = SNAPSHOT_TEXT + SNAPSHOT_BOOL
SNAPSHOT = _struct(*[(c, S) for c in SNAPSHOT_TEXT], *[(c, B) for c in SNAPSHOT_BOOL])

KEY = "surrogate_id"
# Every snapshot column except the row key is change-tracked.
TRACKED = [c for c in SNAPSHOT_COLUMNS if c != KEY]

HISTORY_COLUMNS = SNAPSHOT_COLUMNS + ["valid_from", "valid_to"]
HISTORY = _struct(*[(f.name, f.dataType) for f in SNAPSHOT.fields], ("valid_from", TS), ("valid_to", TS))

SOURCES = {
    "businesses": BUSINESSES,
    "contacts": CONTACTS,
    "leads": LEADS,
    "invoices": INVOICES,
    "contact_lead_history": HISTORY,
}
