"""Structured Streaming jobs: link arriving leads, and keep first invoice dates as invoices arrive.

Both read a folder that files are appended to, process it in micro-batches and write each
batch's output to its own ``batch=<id>`` folder, overwriting it if the batch is replayed after a
failure. With the query's checkpoint this gives exactly-once output across restarts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom import schemas
from kinloom.plans import contact_leads as cl


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    return write


def link_lead_stream(spark: SparkSession, leads_path: str, contacts: DataFrame, output: str, checkpoint: str,
                     tenants: Sequence[str] | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Link each micro-batch of arriving leads to the cleaned, static ``contacts``.

    A lead's pairs depend only on the lead and the contacts, so every batch is linked on its
    own and no streaming state is kept. Returns the started query (already finished when
    ``available_now``).
    """
    reader = spark.readStream.schema(schemas.LEADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    leads = reader.parquet(leads_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        pairs = cl.link_pairs(contacts, cl.clean_leads(batch, tenants)).select(
            "business_id", "contact_id", "lead_id", "contact_email_match", "contact_name_match",
            "contact_phone_match", "contact_mobile_match")
        _write_batch(output)(pairs, batch_id)

    w = leads.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def first_invoice_stream(spark: SparkSession, invoices_path: str, businesses: DataFrame, output: str,
                         checkpoint: str, run_ts=cl.DEFAULT_RUN_TS, tenants: Sequence[str] | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the running minimum eligible invoice date per (business, contact) as invoices arrive.

    The minimum lives in the streaming state store (restored from the checkpoint on restart);
    each batch writes the keys whose minimum changed. Late rows with old dates simply lower a
    key's minimum, and repeated rows change nothing.
    """
    reader = spark.readStream.schema(schemas.INVOICES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    invoices = reader.parquet(invoices_path)
    running = (cl.eligible_invoices(invoices, businesses, run_ts, tenants)
                 .groupBy("business_id", "contact_id").agg(F.min("date").alias("first_invoice_date")))
    w = (running.writeStream.outputMode("update").foreachBatch(_write_batch(output))
                .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def read_stream_output(spark: SparkSession, output: str, schema) -> DataFrame:
    """All batches written so far (empty when none)."""
    from kinloom.sources.files import path_exists

    struct = spark.createDataFrame([], schema).schema
    if not path_exists(spark, output):
        return spark.createDataFrame([], struct)
    return spark.read.schema(struct).option("basePath", output).parquet(output).select(*struct.fieldNames())


def latest_first_dates(updates: DataFrame) -> DataFrame:
    """The final first invoice date per key from the per-batch updates (minimums only decrease)."""
    return updates.groupBy("business_id", "contact_id").agg(F.min("first_invoice_date").alias("first_invoice_date"))

