"""When marketing spend pays for itself, per channel and month of acquisition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.history import combine_aggregates
from tidemark.plans import sqlbits as q

GROUP = ("channel", "month_start")


def _channel():
    return F.lower(F.trim("channel")).alias("channel")


def channel_payback(rows: DataFrame, acquisition: DataFrame, spend: DataFrame) -> DataFrame:
    """Per channel and month in which its customers were won: spend, customers,
    cost per customer, their revenue in the first twelve months and to date,
    the return after twelve months, and the number of months after which their
    summed revenue reached the spend (NULL if it never did or nothing was spent).

    Case and outer spaces of channel names don't matter; no name is a channel of its own."""
    costs = spend.distinct().groupBy(_channel(), F.trunc("spend_month", "month").alias("month_start")).agg(F.sum("spend").alias("spend"))
    won = acquisition.select("customer_id", _channel(), F.trunc("acquired_on", "month").alias("month_start")).distinct()
    customers = won.groupBy(*GROUP).agg(F.count("*").alias("customers"))
    age = F.months_between(F.col("row_month"), F.col("month_start")).cast("int")
    paid = rows.select("customer_id", F.col("month_start").alias("row_month"), "monthly_charges").join(won, "customer_id").where("row_month >= month_start")
    monthly = paid.groupBy(*GROUP, age.alias("age")).agg(F.coalesce(F.sum("monthly_charges"), F.lit(0)).alias("revenue"))
    so_far = F.sum("revenue").over(Window.partitionBy(*GROUP).orderBy("age"))
    curves = monthly.withColumn("total", so_far).groupBy(*GROUP).agg(
        F.sum(F.when(F.col("age") < 12, F.col("revenue"))).alias("revenue_12m"), F.sum("revenue").alias("revenue_to_date"),
        F.array_sort(F.collect_list(F.struct("age", "total"))).alias("curve"))  # one entry per month
    reached = F.filter("curve", lambda x: x["total"] >= F.col("spend"))
    money = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(22,2)").alias(name)
    found = combine_aggregates(costs, customers, curves, by=GROUP).select(
        *GROUP, money("spend"), F.coalesce("customers", F.lit(0)).alias("customers"), money("revenue_12m"), money("revenue_to_date"), "curve")
    ratio = lambda a, b: F.col(a).cast("double") / F.when(F.col(b) != 0, F.col(b).cast("double"))
    return found.select(
        *GROUP, "spend", "customers", ratio("spend", "customers").alias("cac"), "revenue_12m", "revenue_to_date", ratio("revenue_12m", "spend").alias("return_12m"),
        F.when(F.col("spend") > 0, F.array_min(F.transform(reached, lambda x: x["age"])) + 1).cast("int").alias("payback_months"))


CHANNEL_PAYBACK_SQL = f"""
WITH {q.MONTH_ROWS},
s AS (SELECT lower(trim(channel)) AS channel, CAST(date_trunc('month', spend_month) AS DATE) AS month_start, sum(spend) AS spend
      FROM (SELECT DISTINCT * FROM acquisition_spend) GROUP BY 1, 2),
w AS (SELECT DISTINCT customer_id, lower(trim(channel)) AS channel, CAST(date_trunc('month', acquired_on) AS DATE) AS month_start FROM customer_acquisition),
c AS (SELECT channel, month_start, count(*) AS customers FROM w GROUP BY 1, 2),
r AS (SELECT w.channel, w.month_start, date_diff('month', w.month_start, m.month_start) AS age, coalesce(sum(monthly_charges), 0) AS revenue
      FROM w JOIN month_rows m ON m.customer_id = w.customer_id AND m.month_start >= w.month_start GROUP BY 1, 2, 3),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY channel, month_start ORDER BY age) AS total FROM r),
k AS (SELECT channel, month_start FROM s UNION SELECT channel, month_start FROM c),
j AS (SELECT k.*, coalesce(s.spend, 0) AS spend, coalesce(c.customers, 0) AS customers,
             (SELECT coalesce(sum(revenue), 0) FROM r WHERE r.channel IS NOT DISTINCT FROM k.channel AND r.month_start = k.month_start AND age < 12) AS r12,
             (SELECT coalesce(sum(revenue), 0) FROM r WHERE r.channel IS NOT DISTINCT FROM k.channel AND r.month_start = k.month_start) AS r_all,
             (SELECT min(age) FROM t WHERE t.channel IS NOT DISTINCT FROM k.channel AND t.month_start = k.month_start AND total >= coalesce(s.spend, 0)) AS age
      FROM k LEFT JOIN s ON s.channel IS NOT DISTINCT FROM k.channel AND s.month_start = k.month_start
             LEFT JOIN c ON c.channel IS NOT DISTINCT FROM k.channel AND c.month_start = k.month_start)
SELECT channel, month_start, CAST(spend AS DECIMAL(22,2)) AS spend, customers, CASE WHEN customers <> 0 THEN CAST(spend AS DOUBLE) / customers END AS cac,
       CAST(r12 AS DECIMAL(22,2)) AS revenue_12m, CAST(r_all AS DECIMAL(22,2)) AS revenue_to_date,
       CASE WHEN spend <> 0 THEN CAST(r12 AS DOUBLE) / CAST(spend AS DOUBLE) END AS return_12m,
       CAST(CASE WHEN spend > 0 THEN age + 1 END AS INTEGER) AS payback_months
FROM j
"""
