"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark plans.

The statements read the source tables as views under their own names (businesses, contacts,
leads, invoices, contact_lead_history) with the jobs' default parameters. They are written
the plain way: linking evaluates every rule on every contact-lead pair of a business (a cross
join per tenant), overlaps compare every pair of versions, and so on. That is deliberate: they
check the keyed, shuffle-light Spark plans by a different method, at test sizes only.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMP '2024-12-31 13:00:00'"

# Unicode White_Space in RE2 syntax: ASCII white space, vertical tab, NEL and the Z categories.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _clean(c: str) -> str:
    return f"lower(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'))"


def _digits(c: str) -> str:
    return f"nullif(regexp_replace({c}, '[^0-9]', '', 'g'), '')"


def _suffix(c: str, l: str) -> str:
    return (f"coalesce(length({c}) >= 5 AND length({l}) >= 5 AND (ends_with({l}, {c}) OR ends_with({c}, {l}) "
            f"OR (starts_with({c}, '04') AND (ends_with({l}, substr({c}, 2)) OR ends_with({c}, substr({l}, 2))))), false)")


_ANY_HISTORY_FLAG = "(contact_email_match OR contact_phone_match OR contact_mobile_match OR contact_name_match)"
_ANY_PAIR_FLAG = "(p.contact_email_match OR p.contact_name_match OR p.contact_phone_match OR p.contact_mobile_match)"

TRACKED = ["business_id", "contact_id", "lead_id", "lead_type", "contact_email", "contact_phone",
           "contact_mobile", "contact_first_name", "contact_last_name", "contact_name", "lead_email",
           "lead_phone", "lead_name", "first_invoice_date", "contact_lead_first_match", "contact_email_match",
           "contact_phone_match", "contact_mobile_match", "contact_name_match"]
SNAPSHOT_COLS = ["business_id", "contact_id", "lead_id", "lead_type", "surrogate_id", "contact_email",
                 "contact_phone", "contact_mobile", "contact_first_name", "contact_last_name", "contact_name",
                 "lead_email", "lead_phone", "lead_name", "first_invoice_date", "contact_lead_first_match",
                 "contact_email_match", "contact_phone_match", "contact_mobile_match", "contact_name_match"]
HISTORY_COLS = SNAPSHOT_COLS + ["valid_from", "valid_to"]


_CARRIED = "EXISTS (SELECT 1 FROM hist_flagged h WHERE h.contact_id = p.contact_id AND h.lead_id = p.lead_id)"


def _ctes(tenant_pred: str | None = None, run_ts: str = RUN_TS, history: str = "contact_lead_history") -> str:
    """The shared WITH-list: eligible invoices, cleaned inputs, all pairs, links, firsts, snapshot.

    ``tenant_pred`` is a predicate on ``{col}`` choosing the run's tenants (all when None).
    """
    pred = tenant_pred or "TRUE"
    return f"""
tenants AS (SELECT id AS business_id FROM businesses WHERE {pred.format(col='id')}
            UNION SELECT business_id FROM contacts WHERE {pred.format(col='business_id')}
            UNION SELECT business_id FROM leads WHERE {pred.format(col='business_id')}
            UNION SELECT business_id FROM {history} WHERE {pred.format(col='business_id')}),
eligible AS (
  SELECT i.id, b.id AS business_id, i.contact_id, i.date, i.updated_at, i.status, i.source, i.integration
  FROM invoices i JOIN businesses b ON i.business_mongo_id = b.mongo_id
  WHERE b.id IN (SELECT business_id FROM tenants)
    AND i.updated_at <= {run_ts}
    AND (i.status IN ('paid', 'authorised', 'delivered', 'completed', 'processing', 'open', 'closed')
         OR i.source IN ('invoices', 'orders') OR i.integration = 'csv')),
fid AS (SELECT business_id, contact_id, min(date) AS first_invoice_date FROM eligible GROUP BY business_id, contact_id),
cc AS (
  SELECT c.business_id, c.id AS contact_id, {_clean('c.email')} AS email, {_clean('c.name')} AS contact_name,
         {_clean('c.first_name')} AS contact_first_name, {_clean('c.last_name')} AS contact_last_name,
         {_digits('c.phone')} AS phone, {_digits('c.mobile')} AS mobile, c.created_at AS contact_created_at,
         f.first_invoice_date
  FROM contacts c LEFT JOIN fid f ON f.business_id = c.business_id AND f.contact_id = c.id
  WHERE c.business_id IN (SELECT business_id FROM tenants)),
cl AS (
  SELECT business_id, id AS lead_id, {_clean('email')} AS email, {_clean('name')} AS lead_name,
         {_digits('phone')} AS phone, type AS lead_type, created_at AS lead_created_at
  FROM leads WHERE deleted_at IS NULL AND business_id IN (SELECT business_id FROM tenants)),
allpairs AS (
  SELECT c.business_id, c.contact_id, l.lead_id, l.lead_type, l.lead_created_at, c.first_invoice_date,
         c.email AS contact_email, c.phone AS contact_phone, c.mobile AS contact_mobile,
         c.contact_first_name, c.contact_last_name, c.contact_name,
         l.email AS lead_email, l.phone AS lead_phone, l.lead_name,
         coalesce(l.email <> '' AND l.email = c.email, false) AS contact_email_match,
         coalesce(l.lead_name <> '' AND (l.lead_name = c.contact_name
                  OR l.lead_name = c.contact_first_name || ' ' || c.contact_last_name), false) AS contact_name_match,
         {_suffix('c.phone', 'l.phone')} AS contact_phone_match,
         {_suffix('c.mobile', 'l.phone')} AS contact_mobile_match
  FROM cc c JOIN cl l ON c.business_id = l.business_id),
linked AS (SELECT * FROM allpairs p WHERE {_ANY_PAIR_FLAG}),
fm AS (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY lead_created_at ASC NULLS LAST, lead_id) = 1
                 AS contact_lead_first_match FROM linked),
hist_flagged AS (SELECT * FROM {history} WHERE {_ANY_HISTORY_FLAG}),
unmatched AS (
  SELECT c.business_id, c.contact_id FROM cc c
  WHERE c.business_id IN (SELECT business_id FROM cl)
    AND c.contact_id NOT IN (SELECT contact_id FROM linked)
    AND c.contact_id NOT IN (SELECT contact_id FROM {history} WHERE contact_lead_first_match)),
snap AS (
  SELECT p.business_id, p.contact_id, p.lead_id, p.lead_type,
         md5(p.business_id || '|' || p.contact_id || '|' || p.lead_id) AS surrogate_id,
         p.contact_email, p.contact_phone, p.contact_mobile, p.contact_first_name, p.contact_last_name,
         p.contact_name, p.lead_email, p.lead_phone, p.lead_name,
         strftime(p.first_invoice_date, '%Y-%m-%d') AS first_invoice_date,
         coalesce(f.contact_lead_first_match, false) AS contact_lead_first_match,
         p.contact_email_match, p.contact_phone_match, p.contact_mobile_match, p.contact_name_match
  FROM allpairs p LEFT JOIN fm f ON f.contact_id = p.contact_id AND f.lead_id = p.lead_id
  WHERE {_ANY_PAIR_FLAG} OR {_CARRIED}
  UNION ALL
  SELECT c.business_id, c.contact_id, NULL, NULL, md5(c.business_id || '|' || c.contact_id || '|' || ''),
         c.email, c.phone, c.mobile, c.contact_first_name, c.contact_last_name, c.contact_name,
         NULL, NULL, NULL, strftime(c.first_invoice_date, '%Y-%m-%d'),
         CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN)
  FROM unmatched u JOIN cc c ON c.contact_id = u.contact_id)"""


def _merge_ctes(run_ts: str = RUN_TS, history: str = "contact_lead_history") -> str:
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM h.{c}" for c in TRACKED)
    return f""",
o AS (SELECT * FROM {history} WHERE valid_to IS NULL AND business_id IN (SELECT business_id FROM tenants)),
o_status AS (
  SELECT h.*, EXISTS (SELECT 1 FROM snap s WHERE s.surrogate_id = h.surrogate_id AND {same}) AS same,
         EXISTS (SELECT 1 FROM snap s WHERE s.surrogate_id = h.surrogate_id) AS in_snap
  FROM o h),
opened AS (
  SELECT s.*, {run_ts} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM snap s
  WHERE NOT EXISTS (SELECT 1 FROM o h WHERE h.surrogate_id = s.surrogate_id AND {same}))"""


def _cols(prefix: str = "", replace: dict | None = None) -> str:
    replace = replace or {}
    return ", ".join(replace.get(c, f"{prefix}{c}") + (f" AS {c}" if c in replace else "") for c in HISTORY_COLS)


def _merged(run_ts: str = RUN_TS, history: str = "contact_lead_history") -> str:
    return f"""
SELECT {_cols()} FROM {history} WHERE NOT (valid_to IS NULL AND business_id IN (SELECT business_id FROM tenants))
UNION ALL
SELECT {_cols(replace={'valid_to': f"CASE WHEN same THEN valid_to ELSE {run_ts} END"})} FROM o_status
UNION ALL
SELECT {_cols()} FROM opened"""


_BASE = "WITH " + _ctes()
_SNAP_COLS = ", ".join(SNAPSHOT_COLS)

ELIGIBLE_INVOICES = _BASE + "\nSELECT * FROM eligible"
FIRST_INVOICE_DATES = _BASE + "\nSELECT * FROM fid"
CLEANED_CONTACTS = _BASE + "\nSELECT * FROM cc"
CLEANED_LEADS = _BASE + "\nSELECT * FROM cl"
LINKED_PAIRS = _BASE + """
SELECT business_id, contact_id, lead_id, contact_email_match, contact_name_match, contact_phone_match,
       contact_mobile_match FROM linked"""
EMAIL_PAIRS = _BASE + "\nSELECT business_id, contact_id, lead_id FROM linked WHERE contact_email_match"
NAME_PAIRS = _BASE + "\nSELECT business_id, contact_id, lead_id FROM linked WHERE contact_name_match"
PHONE_PAIRS = _BASE + "\nSELECT business_id, contact_id, lead_id FROM linked WHERE contact_phone_match"
MOBILE_PAIRS = _BASE + "\nSELECT business_id, contact_id, lead_id FROM linked WHERE contact_mobile_match"
ROW_KEYS = _BASE + """
SELECT business_id, contact_id, lead_id, md5(business_id || '|' || contact_id || '|' || lead_id) AS surrogate_id
FROM linked
UNION ALL
SELECT business_id, contact_id, NULL, md5(business_id || '|' || contact_id || '|' || '') FROM cc"""
FIRST_MATCHES = _BASE + "\nSELECT business_id, contact_id, lead_id, lead_created_at, contact_lead_first_match FROM fm"
LEAD_CONTACT_RANKS = _BASE + """
SELECT business_id, contact_id, lead_id, first_invoice_date,
       CAST(row_number() OVER (PARTITION BY business_id, lead_id ORDER BY first_invoice_date ASC NULLS LAST,
                               contact_id) AS INTEGER) AS contact_first_invoice_order
FROM linked"""
LEADS_IN_ORDER = _BASE + """
SELECT business_id, contact_id, lead_id, lead_created_at,
       CAST(row_number() OVER (PARTITION BY contact_id ORDER BY lead_created_at ASC NULLS LAST, lead_id) AS INTEGER) AS lead_order
FROM linked"""
UNMATCHED_CONTACTS = _BASE + "\nSELECT business_id, contact_id FROM unmatched"
SNAPSHOT = _BASE + f"\nSELECT {_SNAP_COLS} FROM snap"


CARRIED_BY_PAIR = _BASE + f"""
SELECT p.business_id, p.contact_id, p.lead_id, {_ANY_PAIR_FLAG} AS contact_lead_match
FROM allpairs p WHERE {_CARRIED}"""

ONE_TO_ONE = _BASE + """,
given AS (SELECT *, row_number() OVER (PARTITION BY business_id, lead_id ORDER BY first_invoice_date NULLS LAST, contact_id) AS n FROM linked),
kept AS (SELECT *, row_number() OVER (PARTITION BY business_id, contact_id ORDER BY lead_created_at NULLS LAST, lead_id) AS m FROM given WHERE n = 1)
SELECT business_id, contact_id, lead_id, first_invoice_date, lead_created_at FROM kept WHERE m = 1"""

LEADS_BY_MONTH = _BASE + """
SELECT l.business_id, CAST(date_trunc('month', l.lead_created_at) AS DATE) AS month, count(*) AS leads,
       count(*) FILTER (EXISTS (SELECT 1 FROM linked p WHERE p.lead_id = l.lead_id)) AS matched_leads,
       count(*) FILTER (EXISTS (SELECT 1 FROM linked p WHERE p.lead_id = l.lead_id
                                AND p.first_invoice_date >= CAST(p.lead_created_at AS DATE))) AS invoiced_leads
FROM cl l GROUP BY ALL"""

MERGED_HISTORY = _BASE + _merge_ctes() + _merged()
OPENED_VERSIONS = _BASE + _merge_ctes() + "\nSELECT * FROM opened"
HARD_DELETES = _BASE + _merge_ctes() + f"""
SELECT {_cols(replace={'valid_to': RUN_TS})} FROM o_status WHERE NOT in_snap"""
PAIR_SCOPE_HISTORY = "WITH " + _ctes() + _merge_ctes() + _merged()
FIRST_LOAD = ("WITH empty_history AS (SELECT * FROM contact_lead_history WHERE FALSE), "
              + _ctes(history="empty_history") + f"\nSELECT snap.*, {RUN_TS} AS valid_from, "
              "CAST(NULL AS TIMESTAMP) AS valid_to FROM snap")

_BIG_AND_SMALL = ("{col} IN (SELECT business_id FROM (SELECT business_id, count(*) AS n FROM contacts GROUP BY 1 "
                  "ORDER BY n DESC, business_id LIMIT 1) UNION SELECT business_id FROM (SELECT business_id, "
                  "count(*) AS n FROM contacts GROUP BY 1 ORDER BY n ASC, business_id LIMIT 1))")
TENANT_REFRESH = "WITH " + _ctes(tenant_pred=_BIG_AND_SMALL) + _merge_ctes() + _merged()

OPEN_VERSIONS = "SELECT * FROM contact_lead_history WHERE valid_to IS NULL"
ALL_VERSIONS = "SELECT * FROM contact_lead_history"
VERSIONS_AS_OF = ("SELECT * FROM contact_lead_history WHERE valid_from <= TIMESTAMP '2024-07-01 00:00:00' "
                  "AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-07-01 00:00:00')")
CHANGE_EVENTS = """
SELECT business_id, contact_id, lead_id, surrogate_id, 'open' AS change, valid_from AS at FROM contact_lead_history
WHERE valid_from > TIMESTAMP '2024-12-01 13:00:00' AND valid_from <= TIMESTAMP '2024-12-31 13:00:00'
UNION ALL
SELECT business_id, contact_id, lead_id, surrogate_id, 'close', valid_to FROM contact_lead_history
WHERE valid_to > TIMESTAMP '2024-12-01 13:00:00' AND valid_to <= TIMESTAMP '2024-12-31 13:00:00'"""
OVERLAPPING_KEYS = """
WITH h AS (SELECT *, row_number() OVER () AS rid,
                  coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS until FROM contact_lead_history),
hit AS (SELECT DISTINCT a.surrogate_id FROM h a JOIN h b ON a.surrogate_id = b.surrogate_id AND a.rid <> b.rid
        WHERE a.valid_from < a.until AND b.valid_from < b.until AND a.valid_from < b.until AND b.valid_from < a.until)
SELECT min(business_id) AS business_id, surrogate_id, count(*) AS versions FROM contact_lead_history
WHERE surrogate_id IN (SELECT surrogate_id FROM hit) GROUP BY surrogate_id"""
BAD_ROW_KEYS = """
SELECT business_id, contact_id, lead_id, surrogate_id,
       md5(business_id || '|' || contact_id || '|' || coalesce(lead_id, '')) AS expected_id, valid_from
FROM contact_lead_history
WHERE surrogate_id IS DISTINCT FROM md5(business_id || '|' || contact_id || '|' || coalesce(lead_id, ''))"""
FIRST_MATCH_CHURN = """
SELECT business_id, contact_id, count(DISTINCT lead_id) AS first_leads FROM contact_lead_history
WHERE contact_lead_first_match AND lead_id IS NOT NULL GROUP BY business_id, contact_id
HAVING count(DISTINCT lead_id) >= 2"""
DUPLICATE_OPEN_KEYS = """
SELECT business_id, contact_id, lead_id, count(*) AS active_count FROM contact_lead_history
WHERE valid_to IS NULL GROUP BY business_id, contact_id, lead_id HAVING count(*) > 1"""
MATCHED_AND_UNMATCHED = """
SELECT business_id, contact_id FROM contact_lead_history WHERE valid_to IS NULL GROUP BY business_id, contact_id
HAVING bool_or(lead_id IS NULL) AND bool_or(lead_id IS NOT NULL)"""
DUPLICATE_OPEN_FIRSTS = """
SELECT business_id, contact_id, lead_id, count(*) AS active_count FROM contact_lead_history
WHERE valid_to IS NULL AND contact_lead_first_match GROUP BY business_id, contact_id, lead_id HAVING count(*) > 1"""
SEVERAL_OPEN_FIRSTS = """
SELECT business_id, contact_id, count(*) AS active_count FROM contact_lead_history
WHERE valid_to IS NULL AND contact_lead_first_match GROUP BY business_id, contact_id HAVING count(*) > 1"""
AUDIT_COUNTS = f"""
SELECT 'detect_active_records' AS audit, TRUE AS blocking, (SELECT count(*) FROM ({DUPLICATE_OPEN_KEYS})) AS violations
UNION ALL SELECT 'detect_contact_matched_but_not_matched', TRUE, (SELECT count(*) FROM ({MATCHED_AND_UNMATCHED}))
UNION ALL SELECT 'detect_more_than_one_first_match', TRUE, (SELECT count(*) FROM ({DUPLICATE_OPEN_FIRSTS}))"""
OPEN_ROWS_OF_BIGGEST_TENANT = """
SELECT * FROM contact_lead_history WHERE valid_to IS NULL AND business_id = (
  SELECT business_id FROM contact_lead_history WHERE valid_to IS NULL GROUP BY business_id
  ORDER BY count(*) DESC, business_id LIMIT 1)"""
ROWS_PER_TENANT = "SELECT business_id, count(*) AS rows FROM contact_lead_history GROUP BY business_id"

COVERAGE = _BASE + """,
b AS (SELECT business_id FROM cc UNION SELECT business_id FROM cl),
nc AS (SELECT business_id, count(*) AS n FROM cc GROUP BY 1),
nl AS (SELECT business_id, count(*) AS n FROM cl GROUP BY 1),
np AS (SELECT business_id, count(*) AS n, count_if(contact_email_match) AS e, count_if(contact_name_match) AS nm,
              count_if(contact_phone_match) AS ph, count_if(contact_mobile_match) AS mo FROM linked GROUP BY 1),
nu AS (SELECT business_id, count(*) AS n FROM cc c
       WHERE business_id IN (SELECT business_id FROM cl) AND contact_id NOT IN (SELECT contact_id FROM linked) GROUP BY 1)
SELECT b.business_id, coalesce(nc.n, 0) AS contacts, coalesce(nl.n, 0) AS live_leads,
       coalesce(nc.n, 0) * coalesce(nl.n, 0) AS all_pairs, coalesce(np.n, 0) AS matched_pairs,
       coalesce(np.e, 0) AS email_pairs, coalesce(np.nm, 0) AS name_pairs, coalesce(np.ph, 0) AS phone_pairs,
       coalesce(np.mo, 0) AS mobile_pairs, coalesce(nu.n, 0) AS unmatched_contacts
FROM b LEFT JOIN nc USING (business_id) LEFT JOIN nl USING (business_id) LEFT JOIN np USING (business_id)
LEFT JOIN nu USING (business_id)"""
_FIRSTS = "(SELECT * FROM fm WHERE contact_lead_first_match)"
LEAD_TYPE_ATTRIBUTION = _BASE + f"""
SELECT business_id, lead_type, count(*) AS first_contacts, count(first_invoice_date) AS invoiced_contacts
FROM {_FIRSTS} GROUP BY business_id, lead_type"""
ATTRIBUTION_LAG = _BASE + f"""
SELECT business_id, contact_id, lead_id,
       CAST(date_diff('day', CAST(lead_created_at AS DATE), first_invoice_date) AS INTEGER) AS lag_days
FROM {_FIRSTS}"""
SHARED_FIRST_LEADS = _BASE + f"""
SELECT business_id, lead_id, count(*) AS contacts FROM {_FIRSTS} GROUP BY business_id, lead_id HAVING count(*) >= 2"""
HOT_BLOCKING_VALUES = _BASE + """,
cv AS (SELECT DISTINCT * FROM (
  SELECT business_id, 'email' AS key_kind, email AS key_value, contact_id AS id FROM cc
  UNION ALL SELECT business_id, 'name', contact_name, contact_id FROM cc
  UNION ALL SELECT business_id, 'name', contact_first_name || ' ' || contact_last_name, contact_id FROM cc
  UNION ALL SELECT business_id, 'number', phone, contact_id FROM cc WHERE length(phone) >= 5
  UNION ALL SELECT business_id, 'number', mobile, contact_id FROM cc WHERE length(mobile) >= 5)
  WHERE key_value IS NOT NULL AND key_value <> ''),
lv AS (SELECT DISTINCT * FROM (
  SELECT business_id, 'email' AS key_kind, email AS key_value, lead_id AS id FROM cl
  UNION ALL SELECT business_id, 'name', lead_name, lead_id FROM cl
  UNION ALL SELECT business_id, 'number', phone, lead_id FROM cl WHERE length(phone) >= 5)
  WHERE key_value IS NOT NULL AND key_value <> ''),
cn AS (SELECT business_id, key_kind, key_value, count(*) AS n FROM cv GROUP BY ALL),
ln AS (SELECT business_id, key_kind, key_value, count(*) AS n FROM lv GROUP BY ALL)
SELECT coalesce(cn.business_id, ln.business_id) AS business_id, coalesce(cn.key_kind, ln.key_kind) AS key_kind,
       coalesce(cn.key_value, ln.key_value) AS key_value, coalesce(cn.n, 0) AS contacts, coalesce(ln.n, 0) AS leads,
       coalesce(cn.n, 0) * coalesce(ln.n, 0) AS pairs
FROM cn FULL OUTER JOIN ln ON cn.business_id = ln.business_id AND cn.key_kind = ln.key_kind AND cn.key_value = ln.key_value
WHERE coalesce(cn.n, 0) * coalesce(ln.n, 0) >= 100"""

_INVOICE_TIES = """
WITH bm AS (SELECT mongo_id, list(id) AS ids FROM businesses WHERE mongo_id IS NOT NULL GROUP BY mongo_id),
t AS (SELECT i.*, c.business_id AS contact_business, c.id IS NOT NULL AS found, bm.ids
      FROM invoices i LEFT JOIN contacts c ON c.id = i.contact_id LEFT JOIN bm ON bm.mongo_id = i.business_mongo_id),
r AS (SELECT *, CASE WHEN contact_id IS NULL THEN 'null_contact'
                     WHEN NOT found THEN 'unknown_contact'
                     WHEN ids IS NULL THEN 'unknown_business'
                     WHEN NOT list_contains(ids, contact_business) THEN 'business_mismatch' END AS reason FROM t)"""
QUARANTINED_INVOICES = _INVOICE_TIES + """
SELECT id, contact_id, business_mongo_id, date, updated_at, status, source, integration, reason FROM r
WHERE reason IS NOT NULL"""
SOURCE_CHECKS = _INVOICE_TIES + f""",
e AS (SELECT {_clean('email')} AS em, {_digits('phone')} AS ph, {_digits('mobile')} AS mo FROM contacts)
SELECT 'invoices' AS table_name, 'null_contact' AS "check", count_if(contact_id IS NULL) AS violations FROM r
UNION ALL SELECT 'invoices', 'unknown_contact', count_if(contact_id IS NOT NULL AND NOT found) FROM r
UNION ALL SELECT 'invoices', 'unknown_business', count_if(ids IS NULL) FROM r
UNION ALL SELECT 'invoices', 'business_mismatch', count_if(found AND ids IS NOT NULL
                                                          AND NOT list_contains(ids, contact_business)) FROM r
UNION ALL SELECT 'invoices', 'future_update', count_if(updated_at > {RUN_TS}) FROM invoices
UNION ALL SELECT 'invoices', 'repeated_row', (SELECT count(*) FROM invoices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices))
UNION ALL SELECT 'leads', 'deleted_before_created', count_if(deleted_at < created_at) FROM leads
UNION ALL SELECT 'leads', 'null_created', count_if(created_at IS NULL) FROM leads
UNION ALL SELECT 'contacts', 'no_contact_details', count_if((em IS NULL OR em = '') AND ph IS NULL AND mo IS NULL) FROM e
UNION ALL SELECT 'businesses', 'null_mongo_id', count_if(mongo_id IS NULL) FROM businesses"""

LINKS_BY_DAY = f"""
SELECT b.business_id, CAST(d.day AS DATE) AS day, count(DISTINCT h.contact_id) AS contacts,
       count(DISTINCT h.contact_id) FILTER (WHERE {_ANY_HISTORY_FLAG}) AS linked_contacts,
       count(DISTINCT h.lead_id) FILTER (WHERE {_ANY_HISTORY_FLAG}) AS linked_leads
FROM (SELECT DISTINCT business_id FROM contact_lead_history) b
CROSS JOIN generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS d(day)
LEFT JOIN contact_lead_history h ON h.business_id = b.business_id AND h.valid_from <= d.day + INTERVAL 13 HOUR
  AND (h.valid_to IS NULL OR h.valid_to > d.day + INTERVAL 13 HOUR)
GROUP BY ALL"""


def _credited(moment: str) -> str:
    return f"""(SELECT h.lead_id FROM contact_lead_history h WHERE h.business_id = i.business_id AND h.contact_id = i.contact_id
  AND h.contact_lead_first_match AND h.lead_id IS NOT NULL AND h.valid_from <= {moment} AND (h.valid_to IS NULL OR h.valid_to > {moment})
  ORDER BY h.valid_from DESC, h.lead_id LIMIT 1)"""


INVOICE_CREDITS = _BASE + f"""
SELECT i.*, {_credited("i.date + INTERVAL 13 HOUR")} AS lead_then, {_credited(RUN_TS)} AS lead_now
FROM (SELECT DISTINCT business_id, id, contact_id, date FROM eligible) i"""

_CONTACT_GONE = "contact_id NOT IN (SELECT id FROM contacts)"
_LEAD_GONE = "lead_id IS NOT NULL AND lead_id NOT IN (SELECT id FROM leads WHERE deleted_at IS NULL)"
ERASED_HISTORY = "SELECT * REPLACE (" + ", ".join(
    [f"CASE WHEN NOT ({_CONTACT_GONE}) THEN {c} END AS {c}" for c in ("contact_email", "contact_phone", "contact_mobile", "contact_first_name",
                                                                      "contact_last_name", "contact_name")]
    + [f"CASE WHEN NOT ({_LEAD_GONE}) THEN {c} END AS {c}" for c in ("lead_email", "lead_phone", "lead_name")]) + ") FROM contact_lead_history"

CONTACTS_BY_NAME = "SELECT email, id, created_at, CAST(NULL AS VARCHAR) AS company, business_id FROM contacts"
INVOICES_WITH_YEAR = ("SELECT id, contact_id, business_mongo_id, date, updated_at, status, source, integration, "
                      "CAST(year(date) AS INTEGER) AS year FROM invoices")
ALL_CONTACTS = "SELECT * FROM contacts"

# query name -> reference SQL
ALL = {
    "eligible_invoices": ELIGIBLE_INVOICES,
    "first_invoice_dates": FIRST_INVOICE_DATES,
    "clean_contacts": CLEANED_CONTACTS,
    "clean_leads": CLEANED_LEADS,
    "surrogate_keys": ROW_KEYS,
    "match_email": EMAIL_PAIRS,
    "match_name": NAME_PAIRS,
    "match_phone": PHONE_PAIRS,
    "match_mobile": MOBILE_PAIRS,
    "link_pairs": LINKED_PAIRS,
    "first_match": FIRST_MATCHES,
    "lead_contact_rank": LEAD_CONTACT_RANKS,
    "unmatched_contacts": UNMATCHED_CONTACTS,
    "snapshot_by_pair": SNAPSHOT,
    "contact_lead_rank": LEADS_IN_ORDER,
    "carry_forward_pair": CARRIED_BY_PAIR,
    "one_to_one_attribution": ONE_TO_ONE,
    "lead_conversion_by_month": LEADS_BY_MONTH,
    "merge_by_pair": MERGED_HISTORY,
    "merge_changes_by_pair": OPENED_VERSIONS,
    "merge_hard_deletes_by_pair": HARD_DELETES,
    "scd2_current": OPEN_VERSIONS,
    "history_as_of": VERSIONS_AS_OF,
    "history_change_feed": CHANGE_EVENTS,
    "history_overlaps": OVERLAPPING_KEYS,
    "history_key_check": BAD_ROW_KEYS,
    "first_match_churn": FIRST_MATCH_CHURN,
    "read_history": ALL_VERSIONS,
    "audit_duplicate_current": DUPLICATE_OPEN_KEYS,
    "audit_matched_and_unmatched": MATCHED_AND_UNMATCHED,
    "audit_duplicate_first_match": DUPLICATE_OPEN_FIRSTS,
    "audit_first_match_per_contact": SEVERAL_OPEN_FIRSTS,
    "audit_report": AUDIT_COUNTS,
    "view_scan": OPEN_ROWS_OF_BIGGEST_TENANT,
    "tenant_views": ROWS_PER_TENANT,
    "contact_lead_first_load": FIRST_LOAD,
    "managed_table": FIRST_LOAD,
    "contact_lead_refresh_pair_scope": PAIR_SCOPE_HISTORY,
    "tenant_refresh_by_pair": TENANT_REFRESH,
    "match_coverage": COVERAGE,
    "lead_type_attribution": LEAD_TYPE_ATTRIBUTION,
    "links_by_day": LINKS_BY_DAY,
    "invoice_attribution": INVOICE_CREDITS,
    "history_erasure": ERASED_HISTORY,
    "attribution_lag": ATTRIBUTION_LAG,
    "shared_first_leads": SHARED_FIRST_LEADS,
    "hot_blocking_keys": HOT_BLOCKING_VALUES,
    "source_quality_report": SOURCE_CHECKS,
    "invoice_quarantine": QUARANTINED_INVOICES,
    "parquet_by_name": CONTACTS_BY_NAME,
    "orc_by_name": CONTACTS_BY_NAME,
    "recursive_scan": INVOICES_WITH_YEAR,
    "register_table": ALL_CONTACTS,
    "external_table": ALL_CONTACTS,
    "lead_stream_linking": LINKED_PAIRS,
    "invoice_stream_first_dates": FIRST_INVOICE_DATES,
}
