"""Events counted so far, so that each event_id counts once with its earliest delivery.

A feed delivers events at least once, and copies may differ. A job that adds up
events in batches asks this store which rows a batch changes: an event seen for
the first time is added; when an earlier delivery turns up later, the values
counted before are taken back and its own are added; all other copies change
nothing. Adding up the signed rows gives what all deliveries at once would give.

The store is partitioned by blocks of event ids, which the billing system gives
in order, so a batch looks up the few blocks that it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import first_per_key
from tidemark.sources.tables import path_exists, write_table

IDS_PER_BLOCK = 1 << 20


def earliest(events: DataFrame, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """One row per event: the delivery with the earliest received_at."""
    return first_per_key(events, list(keys), [F.col("received_at").asc()])


def read_events(spark: SparkSession, path: str, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """The stored events, each once."""
    return earliest(spark.read.parquet(path), keys).drop("id_block", "batch_id")


def changed_events(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """The rows that a batch changes, with ``sign`` 1 to add and -1 to take back.

    ``batch`` has event_id, received_at and the columns to keep. The new rows are
    stored under the batch's number, and only batches with smaller numbers are
    looked up, so that repeating a batch gives the same changes."""
    block = F.floor(F.col("event_id") / IDS_PER_BLOCK)
    new = earliest(batch, keys).withColumn("id_block", block)
    values = [c for c in batch.columns if c not in keys]
    if path_exists(spark, path):
        touched = new.select("id_block").distinct()
        held = spark.read.parquet(path).where(F.col("batch_id") < batch_id).join(F.broadcast(touched), "id_block", "left_semi")
        new = new.join(earliest(held, keys).select(*keys, F.struct(*values).alias("old")), list(keys), "left")
    else:
        new = new.withColumn("old", F.lit(None).cast(new.select(F.struct(*values)).schema[0].dataType))
    changed = new.where(F.col("old").isNull() | (F.col("received_at") < F.col("old.received_at"))).checkpoint()
    stored = changed.drop("old").withColumn("batch_id", F.lit(batch_id))
    write_table(stored, path, ["id_block", "batch_id"], only_touched_partitions=True)
    back = changed.where("old is not null").select(*keys, "old.*", F.lit(-1).alias("sign"))
    return changed.select(*keys, *values, F.lit(1).alias("sign")).unionByName(back)
