"""Removal of the identity of customers that left long ago.

Reports need to tell customers apart, not to know who they are. So departed customers get new
ids, the same in every table, made from the old ones with a random secret that exists
only while the job runs. No table of old and new ids is kept, and a lost task computes the same ids again.
"""

from __future__ import annotations

import base64
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import month_index
from tidemark.plans.refresh import live_version, next_version, write_and_read
from tidemark.sources.tables import write_table

LONGEST_VALID_ID = 20


def departed_customers(raw: DataFrame, months: int = 24) -> DataFrame:
    """``customer_id`` of those whose latest extract is more than ``months`` calendar months before the table's latest."""
    latest = raw.agg(F.max("extract_date").alias("day")).first()["day"]
    last = raw.groupBy("customer_id").agg(F.max("extract_date").alias("last"))
    return last.where(month_index(F.lit(latest).cast("date")) - month_index("last") > months).select("customer_id")


def new_ids(customers: DataFrame, secret: bytes) -> DataFrame:
    """``customer_id`` and its ``new_id`` of 20 characters, 100 random bits. Ids that are too long for the warehouse stay too long."""

    @F.pandas_udf("string")
    def renamed(ids: pd.Series) -> pd.Series:
        code = lambda old: base64.b32encode(hmac.digest(secret, old.encode(), "sha256")).decode()
        return ids.map(lambda old: code(old)[:LONGEST_VALID_ID if len(old) <= LONGEST_VALID_ID else LONGEST_VALID_ID + 6])

    return customers.select("customer_id", renamed("customer_id").alias("new_id"))


def anonymize_departed_customers(spark: SparkSession, tables: dict[str, DataFrame], target: str, months: int = 24) -> DataFrame:
    """Write copies of ``tables`` in which departed customers have new ids and their events no memo.

    ``tables`` holds telco_customer_raw and any others with a customer_id, by name. The copies form a new version below
    ``target``, which counts only once its report is written: a job that stops halfway leaves the version before in
    place (see ``anonymized_folder``). Returns the report: per table its rows, those anonymized, and their customers."""
    departed = departed_customers(tables["telco_customer_raw"], months)
    renamed = new_ids(departed, secrets.token_bytes(32))
    version, report = next_version(spark, target), None
    for name, table in tables.items():
        columns = {c: F.col(c) for c in table.columns} | {"customer_id": F.coalesce("new_id", "customer_id")}
        if "memo" in columns:
            columns["memo"] = F.when(F.col("new_id").isNull(), F.col("memo"))
        write_table(table.join(renamed, "customer_id", "left").select(*[value.alias(c) for c, value in columns.items()]), f"{version}/{name}.parquet")
        # Rows are counted per customer first, so that a large account is one row in the join.
        counted = table.groupBy("customer_id").count().join(departed.withColumn("gone", F.lit(1)), "customer_id", "left").agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("total_rows"), F.coalesce(F.sum(F.col("count") * F.col("gone")), F.lit(0)).alias("anonymized_rows"),
            F.count("gone").alias("customers")).select(F.lit(name).alias("table_name"), "*")
        report = counted if report is None else report.unionByName(counted)
    return write_and_read(spark, report, f"{version}/published")


def anonymized_folder(spark: SparkSession, target: str) -> str | None:
    """The folder with the latest complete copies, which serves reports as their folder of tables; None before the first."""
    return live_version(spark, target)


ANONYMIZE_DEPARTED_CUSTOMERS_SQL = """
WITH d AS (SELECT customer_id FROM telco_customer_raw GROUP BY customer_id
           HAVING date_diff('month', max(extract_date), (SELECT max(extract_date) FROM telco_customer_raw)) > 24),
t AS (SELECT 'telco_customer_raw' AS table_name, customer_id FROM telco_customer_raw UNION ALL SELECT 'billing_events', customer_id FROM billing_events
      UNION ALL SELECT 'customer_acquisition', customer_id FROM customer_acquisition)
SELECT table_name, count(*) AS total_rows, count(d.customer_id) AS anonymized_rows, count(DISTINCT d.customer_id) AS customers
FROM t LEFT JOIN d USING (customer_id) GROUP BY table_name
"""
