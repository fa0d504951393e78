"""Loading many monthly extracts into history tables.

Below its target folder a load keeps:

- ``extracts``: the last delivered row of every customer and extract, with the
  reason if it was rejected, partitioned by extract date;
- ``versions``: periods in which a customer's plan attributes stayed the same;
- ``snapshot``: one row per accepted customer and month, partitioned by month;
- ``subscriptions``: each customer's subscription with its real start and end;
- ``ledger``: which deliveries are in these tables.

The ledger is written last. A run loads only the extracts that are new or were
delivered again since, and a run that broke off is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import count_where
from tidemark.functions.columns import is_exactly, month_label, month_start, total_charges_amount
from tidemark.plans import history, refresh, warehouse
from tidemark.sources.tables import write_table


def _latest_deliveries(raw: DataFrame) -> DataFrame:
    """Per customer and extract the row loaded last, with its number of different loads and the reason for a rejection."""
    key = Window.partitionBy("customer_id", "extract_date")
    ranked = raw.select("*", F.row_number().over(key.orderBy(F.desc("load_timestamp"))).alias("_place"),
                        F.size(F.collect_set("load_timestamp").over(key)).alias("loads"))
    return ranked.where("_place = 1").drop("_place").withColumn("reason", warehouse.rejection_reason())


def subscriptions(accepted: DataFrame) -> DataFrame:
    """One subscription per customer: it starts its tenure before the first
    extract that has one, ends with the extract that reports the churn, and has
    the values of the last extract."""
    known = F.when(F.col("tenure") >= 0, F.struct("extract_date", F.add_months("extract_date", -F.col("tenure")).alias("start")))
    latest = lambda column: F.max_by(column, "extract_date").alias(column)
    found = accepted.groupBy("customer_id").agg(
        F.min(known)["start"].alias("subscription_start_date"),
        F.min(F.when(is_exactly("churn", "Yes"), F.col("extract_date"))).alias("subscription_end_date"),
        *map(latest, ("tenure", "churn", "monthly_charges", "total_charges")))
    return found.select(
        "customer_id", "subscription_start_date", "subscription_end_date", F.col("tenure").alias("tenure_months"),
        is_exactly("churn", "No").alias("is_active"), F.col("subscription_end_date").isNotNull().alias("churned"), "monthly_charges",
        total_charges_amount().cast("decimal(10,2)").alias("total_charges"), F.trunc("subscription_start_date", "month").alias("cohort_month"))


def load_report(extracts: DataFrame) -> DataFrame:
    """Per extract: rows received, superseded by a later delivery, accepted and
    rejected; customers accepted for the first time, churned, and vanished
    since the extract before without having churned; and the accepted MRR."""
    is_accepted = F.col("reason") == ""
    following = extracts.select("extract_date").distinct().withColumn("next_extract", F.lead("extract_date").over(Window.orderBy("extract_date")))
    by_customer = Window.partitionBy("customer_id").orderBy("extract_date")
    accepted = extracts.where(is_accepted).select("extract_date", "churn", F.lag("extract_date").over(by_customer).isNull().alias("is_first"),
                                                  F.lead("extract_date").over(by_customer).alias("next_row"))
    left = accepted.join(F.broadcast(following), "extract_date").where(~F.col("next_row").eqNullSafe(F.col("next_extract")) & ~is_exactly("churn", "Yes"))
    counts = extracts.groupBy("extract_date").agg(
        F.sum("loads").alias("received"), F.sum(F.col("loads") - 1).alias("superseded"), count_where(is_accepted).alias("accepted"),
        count_where(~is_accepted).alias("rejected"), count_where(is_accepted & is_exactly("churn", "Yes")).alias("churned_customers"),
        F.coalesce(F.sum(F.when(is_accepted, F.col("monthly_charges"))), F.lit(0)).cast("decimal(22,2)").alias("total_mrr"))
    new = accepted.groupBy("extract_date").agg(count_where(F.col("is_first")).alias("new_customers"))
    vanished = left.where("next_extract is not null").groupBy(F.col("next_extract").alias("extract_date")).agg(F.count("*").alias("vanished_customers"))
    return counts.join(new, "extract_date", "left").join(vanished, "extract_date", "left").select(
        "extract_date", "received", "superseded", "accepted", "rejected", F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
        "churned_customers", F.coalesce("vanished_customers", F.lit(0)).alias("vanished_customers"), "total_mrr")


def load_extracts(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Load the extracts in ``raw`` that the tables below ``target`` lack, and
    return the :func:`load_report` of all extracts loaded so far. ``raw`` holds
    all deliveries of an extract, or none."""
    ledger, next_ledger = refresh.stored_table(spark, f"{target}/ledger")
    arrived = raw.groupBy("extract_date").agg(F.max("load_timestamp").alias("last_load"), F.count("*").alias("rows"))
    due = arrived if ledger is None else arrived.join(ledger, arrived.columns, "left_anti")
    days = sorted(r.extract_date for r in due.collect())  # one row per extract
    path = f"{target}/extracts"
    if days:
        write_table(_latest_deliveries(raw.where(F.col("extract_date").isin(days))), path, ["extract_date"], only_touched_partitions=True)
        accepted = spark.read.parquet(path).where("reason = ''")
        refresh.merge_attribute_history(spark, f"{target}/versions", accepted.where(F.col("extract_date").isin(days)), days)
        months = sorted({day.replace(day=1) for day in days})
        rows = accepted.select("*", month_start("extract_date").alias("month_start"), month_label(month_start("extract_date")).alias("month"))
        snapshot = history.snapshot_from_history(rows.where(F.col("month_start").isin(months)))
        for month in months if ledger is not None else ():  # a month may have lost all its rows
            write_table(snapshot.limit(0).drop("snapshot_date"), f"{target}/snapshot/snapshot_date={month}")
        write_table(snapshot, f"{target}/snapshot", ["snapshot_date"], only_touched_partitions=True)
        write_table(subscriptions(accepted), refresh.stored_table(spark, f"{target}/subscriptions")[1])
        loaded = arrived if ledger is None else ledger.join(arrived, "extract_date", "left_anti").unionByName(arrived)
        write_table(loaded.coalesce(1), next_ledger)
    return load_report(spark.read.parquet(path))


BACKFILL_REPORT_SQL = f"""
WITH loads AS (SELECT DISTINCT ON (customer_id, extract_date, load_timestamp) * FROM telco_customer_raw),
latest AS (SELECT *, {warehouse.ACCEPTED_SQL} AS accepted FROM loads
           QUALIFY row_number() OVER (PARTITION BY customer_id, extract_date ORDER BY load_timestamp DESC) = 1),
days AS (SELECT extract_date, count(*) AS received, lag(extract_date) OVER (ORDER BY extract_date) AS before FROM loads GROUP BY 1),
ok AS (SELECT * FROM latest WHERE accepted)
SELECT d.extract_date, d.received, d.received - (SELECT count(*) FROM latest l WHERE l.extract_date = d.extract_date) AS superseded,
       (SELECT count(*) FROM ok WHERE ok.extract_date = d.extract_date) AS accepted,
       (SELECT count(*) FROM latest l WHERE l.extract_date = d.extract_date AND NOT accepted) AS rejected,
       (SELECT count(*) FROM (SELECT min(extract_date) AS first FROM ok GROUP BY customer_id) WHERE first = d.extract_date) AS new_customers,
       (SELECT count(*) FROM ok WHERE ok.extract_date = d.extract_date AND churn = 'Yes') AS churned_customers,
       (SELECT count(*) FROM ok o WHERE o.extract_date = d.before AND churn IS DISTINCT FROM 'Yes'
          AND NOT EXISTS (SELECT 1 FROM ok n WHERE n.customer_id = o.customer_id AND n.extract_date = d.extract_date)) AS vanished_customers,
       CAST((SELECT coalesce(sum(monthly_charges), 0) FROM ok WHERE ok.extract_date = d.extract_date) AS DECIMAL(22,2)) AS total_mrr
FROM days d
"""
