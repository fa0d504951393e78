"""Net revenue retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import money_pct
from tidemark.functions.columns import is_exactly
from tidemark.functions.ratios import sum_if
from tidemark.plans import sqlbits as q


def mc():
    return F.col("monthly_charges")


def nrr_monthly(rows: DataFrame, from_month: str = "2021-02-01") -> DataFrame:
    """Per month, over rows of customers present before (compared with their
    previous row, the greatest earlier month, across gaps): starting MRR (the
    previous charges), expansion, contraction (churn rows included), churned =
    starting - ending (can be negative), ending MRR, NRR and GRR.

    The months before ``from_month`` are dropped after the comparison, so a
    row in the first kept month still sees its earlier row.
    """
    w = Window.partitionBy("customer_id").orderBy("extract_date")
    prev = F.lag(mc()).over(w)
    moved = (rows.select("month", "month_start", mc().alias("mrr"), prev.alias("prev"),
                         F.lag("extract_date").over(w).isNotNull().alias("has_prev"))
             .filter(F.col("has_prev"))
             .filter(F.col("month_start") >= F.lit(from_month).cast("date")))
    m = moved.groupBy("month").agg(
        F.coalesce(F.sum("prev"), F.lit(0)).alias("starting_mrr"),
        F.coalesce(F.sum(F.greatest(F.col("mrr") - F.col("prev"), F.lit(0))), F.lit(0)).alias("expansion_mrr"),
        F.coalesce(F.sum(F.greatest(F.col("prev") - F.col("mrr"), F.lit(0))), F.lit(0)).alias("contraction_mrr"),
        F.coalesce(F.sum("mrr"), F.lit(0)).alias("ending_mrr"),
    )
    return m.select(
        "month",
        F.col("starting_mrr").cast("decimal(20,2)").alias("starting_mrr"),
        F.col("expansion_mrr").cast("decimal(20,2)").alias("expansion_mrr"),
        F.col("contraction_mrr").cast("decimal(20,2)").alias("contraction_mrr"),
        (F.col("starting_mrr") - F.col("ending_mrr")).cast("decimal(20,2)").alias("churned_mrr"),
        F.col("ending_mrr").cast("decimal(20,2)").alias("ending_mrr"),
        money_pct(F.col("ending_mrr"), F.col("starting_mrr")).alias("nrr_pct"),
        money_pct(F.col("ending_mrr") - F.col("expansion_mrr"), F.col("starting_mrr")).alias("grr_pct"),
    )


NRR_MONTHLY_SQL = f"""
WITH {q.MONTH_ROWS},
moved AS (
  SELECT month, month_start, monthly_charges AS mrr, lag(monthly_charges) OVER w AS prev,
         lag(extract_date) OVER w IS NOT NULL AS has_prev
  FROM month_rows WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
m AS (
  SELECT month, coalesce(sum(prev), 0) AS s, coalesce(sum(greatest(mrr - prev, 0)), 0) AS e,
         coalesce(sum(greatest(prev - mrr, 0)), 0) AS c, coalesce(sum(mrr), 0) AS en
  FROM moved WHERE has_prev AND month_start >= DATE '2021-02-01' GROUP BY month)
SELECT month, CAST(s AS DECIMAL(20,2)) AS starting_mrr, CAST(e AS DECIMAL(20,2)) AS expansion_mrr,
       CAST(c AS DECIMAL(20,2)) AS contraction_mrr, CAST(s - en AS DECIMAL(20,2)) AS churned_mrr,
       CAST(en AS DECIMAL(20,2)) AS ending_mrr,
       {q.round_div(f"100 * {q.cents('en')}", q.cents('s'), 2, 10)} AS nrr_pct,
       {q.round_div(f"100 * {q.cents('en - e')}", q.cents('s'), 2, 10)} AS grr_pct
FROM m ORDER BY month
"""


def nrr_by_contract(customers: DataFrame) -> DataFrame:
    """Per contract text: summed charges of all customers (starting) and of
    those whose churn is exactly 'No' (current), and current / starting."""
    g = customers.groupBy(F.col("contract").alias("contract_type")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(mc()).alias("total_starting_mrr"),
        sum_if(is_exactly("churn", "No"), mc()).alias("total_current_mrr"),
    )
    return g.select(
        "contract_type", "customers",
        F.col("total_starting_mrr").cast("decimal(20,2)").alias("total_starting_mrr"),
        F.col("total_current_mrr").cast("decimal(20,2)").alias("total_current_mrr"),
        money_pct(F.col("total_current_mrr"), F.col("total_starting_mrr")).alias("nrr_pct"),
    )


NRR_BY_CONTRACT_SQL = f"""
WITH {q.CUSTOMERS},
g AS (SELECT contract AS contract_type, count(*) AS customers, sum(monthly_charges) AS s,
             coalesce(sum(CASE WHEN churn = 'No' THEN monthly_charges END), 0) AS cur
      FROM customers GROUP BY contract)
SELECT contract_type, customers, CAST(s AS DECIMAL(20,2)) AS total_starting_mrr, CAST(cur AS DECIMAL(20,2)) AS total_current_mrr,
       {q.round_div(f"100 * {q.cents('cur')}", q.cents('s'), 2, 10)} AS nrr_pct
FROM g ORDER BY nrr_pct DESC NULLS LAST
"""
