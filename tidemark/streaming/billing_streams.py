"""Streaming reports over the billing feed.

Both streams count each event_id once and survive restarts through their
checkpoints.

Each micro-batch of billed revenue adds partial sums per month, written
idempotently per batch. An event counts with its earliest delivery and only if
that came within 45 days after the service month; when an earlier delivery
turns up in a later batch, the sums are corrected.

The daily account estimate keeps one HyperLogLog sketch per day and batch;
sketches merge, so the estimate covers late events whenever they arrive, and
the exact event count uses the same once-only bookkeeping per event and day.

Overdue notices read the invoices' due dates as a second stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import first_per_key
from tidemark.sources.schemas import BILLING_EVENTS, INVOICE_DUE_DATES
from tidemark.sources.tables import write_table
from tidemark.streaming.event_store import changed_events, read_events

CUTOFF_DAYS_AFTER_MONTH_END = 45


def _events_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(BILLING_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def cutoff(billing_month: str = "billing_month"):
    """First day of the month after the service month, plus 45 days."""
    return (F.add_months(F.col(billing_month), 1) + F.expr(f"INTERVAL {CUTOFF_DAYS_AFTER_MONTH_END} DAYS")) \
        .cast("timestamp_ntz")


def billed_revenue(changes: DataFrame) -> DataFrame:
    """Sums per service month of signed events (see :func:`changed_events`)
    that were received before their cut-off."""
    a = F.col("amount") * F.col("sign")
    t = F.col("event_type")
    zero = F.lit(0).cast("decimal(22,2)")
    return changes.filter(F.col("received_at") < cutoff()).groupBy("billing_month").agg(
        F.coalesce(F.sum(F.when(t == "invoice", a)), zero).cast("decimal(22,2)").alias("invoiced"),
        F.coalesce(-F.sum(F.when(t == "payment", a)), zero).cast("decimal(22,2)").alias("collected"),
        F.coalesce(-F.sum(F.when(t == "credit", a)), zero).cast("decimal(22,2)").alias("credited"),
        F.coalesce(F.sum(F.when(t == "late_fee", a)), zero).cast("decimal(22,2)").alias("late_fees"),
        F.coalesce(F.sum(F.when(t == "refund", a)), zero).cast("decimal(22,2)").alias("refunds"),
        F.sum("sign").alias("events"))


def count_billing_batch(spark: SparkSession, batch: DataFrame, batch_id: int, counted_path: str,
                        partials_path: str) -> None:
    """Add one micro-batch of billing events: what it changes is summed per
    month and written under (billing_month, batch_id)."""
    columns = batch.select("event_id", "received_at", "billing_month", "event_type", "amount")
    changes = changed_events(spark, columns, batch_id, counted_path)
    write_table(billed_revenue(changes).withColumn("batch_id", F.lit(batch_id)), partials_path,
                ["billing_month", "batch_id"], only_touched_partitions=True)


def read_billed_revenue(spark: SparkSession, partials_path: str) -> DataFrame:
    """Monthly billed revenue: the per-batch partial sums added up."""
    sums = ["invoiced", "collected", "credited", "late_fees", "refunds"]
    parts = spark.read.parquet(partials_path)
    return parts.groupBy("billing_month").agg(
        *[F.sum(c).cast("decimal(22,2)").alias(c) for c in sums], F.sum("events").alias("events")).filter("events > 0")


def billed_revenue_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    """Monthly billed revenue by service month from the event stream. An
    event counts only when received before its cut-off (the first day of the
    next month plus 45 days); later deliveries are ignored, and each event_id
    counts once however often it is re-sent. Returns the StreamingQuery;
    :func:`read_billed_revenue` on ``target`` gives the result."""
    events = _events_stream(spark, source, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        count_billing_batch(spark, batch, batch_id, f"{target}/counted_events", f"{target}/partials")

    return (events.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# log2 of the HyperLogLog sketch size: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14


def count_daily_accounts_batch(spark: SparkSession, batch: DataFrame, batch_id: int, counted_path: str,
                               partials_path: str) -> None:
    """Per event day of one micro-batch: a HyperLogLog sketch of the accounts
    and the number of events not counted for that day before."""
    days = batch.withColumn("event_day", F.to_date("event_time")).withColumn("event_month", F.trunc("event_day", "month"))
    sketches = days.groupBy("event_month", "event_day").agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sketch"))
    fresh = changed_events(spark, days.select("event_id", "event_day", "event_month", "received_at"), batch_id, counted_path,
                           ["event_id", "event_day"])
    counts = fresh.groupBy("event_month", "event_day").agg(F.sum("sign").alias("events"))
    partial = sketches.join(counts, ["event_month", "event_day"], "left").select(
        "event_month", "event_day", "sketch", F.coalesce("events", F.lit(0)).alias("events"),
        F.lit(batch_id).alias("batch_id"))
    write_table(partial, partials_path, ["event_month", "batch_id"], only_touched_partitions=True)


def read_daily_accounts(spark: SparkSession, partials_path: str) -> DataFrame:
    """Per event day: the accounts estimate from the union of the batches'
    sketches, and the exact event count."""
    parts = spark.read.parquet(partials_path)
    return parts.groupBy("event_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_accounts"),
        F.sum("events").alias("events"))


def approx_billed_customers_daily_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                                         max_files_per_trigger: int | None = None):
    """Per calendar day of event time: an estimate of the distinct billed
    accounts and the exact number of distinct events, late events included.
    Each micro-batch adds a mergeable sketch per day; re-sent events change
    neither the distinct accounts nor the event count. Returns the
    StreamingQuery; :func:`read_daily_accounts` on ``target`` gives the
    result."""
    events = _events_stream(spark, source, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        count_daily_accounts_batch(spark, batch, batch_id, f"{target}/counted_events", f"{target}/partials")

    return (events.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def overdue_notices(events: DataFrame, due_dates: DataFrame, as_of: str) -> DataFrame:
    """One notice for each bill that was not fully paid by its due date.

    A bill is all invoices, payments and credits of one account, line and service
    month. ``events`` has each event once. The bill's due date is the latest one
    of its invoices, each as it was set last; bills without one, or due on
    ``as_of`` or later, get no notice. ``shortfall`` is what was unpaid at the
    end of the due date, and ``paid_later`` tells whether later payments cover it."""
    is_invoice = F.col("event_type") == "invoice"
    bill = ["customer_id", "line_ref", "billing_month"]
    known = first_per_key(due_dates, ["event_id"], [F.desc("set_at")])
    due = (events.where(is_invoice).join(known.select("event_id", "due_date"), "event_id")
           .groupBy(*bill).agg(F.max("due_date").alias("due_date")).where(F.col("due_date") < F.lit(as_of).cast("date")))
    amount, on_time = F.col("amount"), is_invoice | (F.to_date("event_time") <= F.col("due_date"))
    open_bills = events.where(F.col("event_type").isin("invoice", "payment", "credit")).join(due, bill).groupBy(*bill, "due_date").agg(
        F.sum(F.when(on_time, amount)).cast("decimal(22,2)").alias("shortfall"),
        (F.coalesce(F.sum(amount), F.lit(0)) <= 0).alias("paid_later"))
    return open_bills.where("shortfall > 0").select(*bill, "due_date", "shortfall", "paid_later")


def overdue_notices_stream(spark: SparkSession, events_source: str, due_dates_source: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None):
    """Follow the billing feed and the due dates as they arrive. Each micro-batch
    stores the events and due dates that it adds, under its own number, so a
    restart neither loses nor repeats any. Returns the StreamingQuery;
    :func:`read_overdue_notices` on ``target`` gives the notices."""
    due_dates = spark.readStream.schema(INVOICE_DUE_DATES)
    if max_files_per_trigger:
        due_dates = due_dates.option("maxFilesPerTrigger", max_files_per_trigger)
    both = _events_stream(spark, events_source, max_files_per_trigger).select(
        "event_id", "received_at", "customer_id", "line_ref", "billing_month", "event_type", "event_time", "amount").unionByName(
        due_dates.parquet(due_dates_source), allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        changed_events(spark, batch.where("received_at is not null").drop("due_date", "set_at"), batch_id, f"{target}/events")
        write_table(batch.where("set_at is not null").select("event_id", "due_date", "set_at", F.lit(batch_id).alias("batch_id")),
                    f"{target}/due_dates", ["batch_id"], only_touched_partitions=True)

    return both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_overdue_notices(spark: SparkSession, target: str, as_of: str = "2024-04-01") -> DataFrame:
    """The notices due before ``as_of`` by all that has arrived so far."""
    return overdue_notices(read_events(spark, f"{target}/events"), spark.read.parquet(f"{target}/due_dates"), as_of)


OVERDUE_NOTICES_SQL = """
WITH e AS (SELECT * FROM billing_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
d AS (SELECT * FROM invoice_due_dates QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY set_at DESC) = 1),
bills AS (SELECT customer_id, line_ref, billing_month, max(due_date) AS due_date FROM e JOIN d USING (event_id)
          WHERE event_type = 'invoice' GROUP BY ALL HAVING max(due_date) < DATE '2024-04-01'),
s AS (SELECT b.*, coalesce(sum(amount) FILTER (WHERE event_type = 'invoice'), 0)
                  + coalesce(sum(amount) FILTER (WHERE event_type <> 'invoice' AND event_time < due_date + INTERVAL 1 DAY), 0) AS shortfall,
             coalesce(-sum(amount) FILTER (WHERE event_type <> 'invoice' AND event_time >= due_date + INTERVAL 1 DAY), 0) AS later
      FROM bills b JOIN e USING (customer_id, line_ref, billing_month) WHERE event_type IN ('invoice', 'payment', 'credit') GROUP BY ALL)
SELECT customer_id, line_ref, billing_month, due_date, CAST(shortfall AS DECIMAL(22,2)) AS shortfall, later >= shortfall AS paid_later
FROM s WHERE shortfall > 0
"""

BILLED_REVENUE_STREAM_SQL = """
WITH events AS (
  SELECT * FROM billing_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT billing_month,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'invoice'), 0) AS DECIMAL(22,2)) AS invoiced,
       CAST(coalesce(-sum(amount) FILTER (WHERE event_type = 'payment'), 0) AS DECIMAL(22,2)) AS collected,
       CAST(coalesce(-sum(amount) FILTER (WHERE event_type = 'credit'), 0) AS DECIMAL(22,2)) AS credited,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'late_fee'), 0) AS DECIMAL(22,2)) AS late_fees,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS DECIMAL(22,2)) AS refunds,
       count(*) AS events
FROM events
WHERE received_at < CAST(billing_month + INTERVAL 1 MONTH + INTERVAL 45 DAY AS TIMESTAMP)
GROUP BY billing_month ORDER BY 1
"""

APPROX_BILLED_CUSTOMERS_DAILY_EXACT_SQL = """
SELECT CAST(event_time AS DATE) AS event_day, count(DISTINCT customer_id) AS approx_accounts,
       count(DISTINCT event_id) AS events
FROM billing_events GROUP BY 1 ORDER BY 1
"""
