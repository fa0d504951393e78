"""Continuous ingest of customer extract files.

Files landing in the extract folder are read as a stream under the fixed
staging schema. Each micro-batch is written to partitions of its own, by
extract_date and batch. Readers take the row with the latest load_timestamp of
each (customer_id, extract_date), so exact copies collapse and a later
re-delivery replaces the earlier version whenever it arrives. Progress is
checkpointed; a restart resumes from the last committed batch. A replayed batch
replaces only what it wrote itself, so a stop at any moment loses no stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import first_per_key
from tidemark.sources.schemas import TELCO_CUSTOMER_RAW
from tidemark.sources.tables import write_table

INGEST_COLUMNS = ("customer_id", "extract_date", "load_timestamp", "contract", "tenure", "monthly_charges",
                  "total_charges", "churn")


def latest_version(df: DataFrame) -> DataFrame:
    """One row per (customer_id, extract_date): the latest load."""
    return first_per_key(df, ["customer_id", "extract_date"], [F.col("load_timestamp").desc()])


def ingest_extract_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream from ``source`` (a folder or file pattern of
    Parquet extracts) into ``target``; returns the StreamingQuery."""
    reader = spark.readStream.schema(TELCO_CUSTOMER_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).select(*INGEST_COLUMNS)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_table(latest_version(batch).withColumn("batch_id", F.lit(batch_id)), target, ["extract_date", "batch_id"],
                    only_touched_partitions=True)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested rows, one per (customer_id, extract_date)."""
    schema = TELCO_CUSTOMER_RAW
    fields = {f.name: f for f in schema.fields}
    from pyspark.sql.types import StructType
    stored = spark.read.schema(StructType([fields[c] for c in INGEST_COLUMNS])).parquet(target)
    return latest_version(stored.select(*INGEST_COLUMNS))
