"""Source data-quality checks and invoice quarantine, run before a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinloom.functions.text import clean_digits, clean_text
from kinloom.jobs.linking import RUN_TS
from kinloom.session import ts_literal, warehouse_root
from kinloom.sources.files import path_exists, read_source

# Invoice checks in the order a quarantined row takes its reason from.
INVOICE_CHECKS = ["null_contact", "unknown_contact", "unknown_business", "business_mismatch"]


def invoice_checks(invoices: DataFrame, contacts: DataFrame, businesses: DataFrame) -> DataFrame:
    """Invoice rows with one boolean per tie-up check (NULL-free) and the first failing reason.

    Contacts and businesses are joined by key after reducing businesses to one row per older
    id, so repeated ids never multiply invoice rows.
    """
    con = contacts.select(F.col("id").alias("contact_id"), F.col("business_id").alias("_contact_business"),
                          F.lit(True).alias("_contact_found"))
    biz = (businesses.where(F.col("mongo_id").isNotNull())
                     .groupBy(F.col("mongo_id").alias("business_mongo_id"))
                     .agg(F.collect_set("id").alias("_businesses")))
    j = invoices.join(con, "contact_id", "left").join(biz, "business_mongo_id", "left")
    found = F.coalesce(F.col("_contact_found"), F.lit(False))
    checks = {
        "null_contact": F.col("contact_id").isNull(),
        "unknown_contact": F.col("contact_id").isNotNull() & ~found,
        "unknown_business": F.col("_businesses").isNull(),
        "business_mismatch": found & F.col("_businesses").isNotNull()
                             & ~F.array_contains(F.col("_businesses"), F.col("_contact_business")),
    }
    reason = F.lit(None).cast("string")
    for name in reversed(INVOICE_CHECKS):
        reason = F.when(checks[name], F.lit(name)).otherwise(reason)
    return j.select(*invoices.columns, *[F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()],
                    reason.alias("reason"))


def source_quality_report(spark, source_dir, run_ts=RUN_TS) -> DataFrame:
    """Ten rule-violation counts over the four source tables (zero counts included)."""
    inv = read_source(spark, source_dir, "invoices")
    contacts = read_source(spark, source_dir, "contacts")
    leads = read_source(spark, source_dir, "leads")
    businesses = read_source(spark, source_dir, "businesses")
    checked = invoice_checks(inv, contacts, businesses)

    def n(cond):
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")

    inv_counts = checked.agg(*[n(F.col(c)).alias(c) for c in INVOICE_CHECKS],
                             n(F.col("updated_at") > ts_literal(run_ts)).alias("future_update"))
    repeated = (inv.groupBy(*inv.columns).agg(F.count(F.lit(1)).alias("_n"))
                   .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated_row")))
    lead_counts = leads.agg(n(F.col("deleted_at") < F.col("created_at")).alias("deleted_before_created"),
                            n(F.col("created_at").isNull()).alias("null_created"))
    email = clean_text("email")
    contact_counts = contacts.agg(n((email.isNull() | (email == "")) & clean_digits("phone").isNull()
                                    & clean_digits("mobile").isNull()).alias("no_contact_details"))
    biz_counts = businesses.agg(n(F.col("mongo_id").isNull()).alias("null_mongo_id"))

    def rows(df, table, names):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check"), F.col(c).alias("violations"))
            for c in names])).alias("r")).select("r.*")

    return (rows(inv_counts, "invoices", [*INVOICE_CHECKS, "future_update"])
            .unionByName(rows(repeated, "invoices", ["repeated_row"]))
            .unionByName(rows(lead_counts, "leads", ["deleted_before_created", "null_created"]))
            .unionByName(rows(contact_counts, "contacts", ["no_contact_details"]))
            .unionByName(rows(biz_counts, "businesses", ["null_mongo_id"])))


def invoice_quarantine(spark, source_dir, target: str | None = None) -> DataFrame:
    """Split invoices into a cleaned table and a quarantine table with the first failing reason.

    Both tables are written in one pass as the two halves of one partitioned write
    (``quarantined=false`` / ``quarantined=true``), so together they hold every input row once.
    Returns the quarantine rows read back.
    """
    import uuid

    inv = read_source(spark, source_dir, "invoices")
    checked = invoice_checks(inv, read_source(spark, source_dir, "contacts"),
                             read_source(spark, source_dir, "businesses"))
    root = (target or f"{warehouse_root(spark)}/kinloom/invoice_split-{uuid.uuid4().hex[:12]}").rstrip("/")
    (checked.select(*inv.columns, "reason", F.col("reason").isNotNull().alias("quarantined"))
            .write.mode("errorifexists").partitionBy("quarantined").parquet(root))
    with_reason = T.StructType([*inv.schema.fields, T.StructField("reason", T.StringType())])
    halves = {}
    for name, flag, schema in (("invoices_clean", "false", inv.schema), ("invoices_quarantine", "true", with_reason)):
        path = f"{root}/quarantined={flag}"
        df = (spark.read.schema(schema).parquet(path) if path_exists(spark, path)
              else spark.createDataFrame([], schema))
        df.createOrReplaceTempView(name)
        halves[name] = df
    return halves["invoices_quarantine"]
