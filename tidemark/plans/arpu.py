"""Revenue per customer and segmentation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import count_where, money_mean, money_pct, number_mean, pct
from tidemark.functions.columns import addon_count, bundle_tier, is_exactly
from tidemark.operators.ranking import tiles
from tidemark.plans import sqlbits as q


def mc():
    return F.col("monthly_charges")


def arpu_trend(rows: DataFrame) -> DataFrame:
    """Per month: distinct customers, MRR, mean charge of all rows, of new
    customers' rows (tenure 0) and of the others (NULL tenure counts as not
    new). A mean over no values is NULL."""
    is_new = F.coalesce(F.col("tenure") == 0, F.lit(False))
    return (rows.groupBy("month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum(mc()).cast("decimal(20,2)").alias("total_mrr"),
        money_mean(mc()).alias("arpu"),
        money_mean(F.when(is_new, mc())).alias("arpu_new_customers"),
        money_mean(F.when(~is_new, mc())).alias("arpu_existing_customers")))


ARPU_TREND_SQL = f"""
WITH {q.MONTH_ROWS}
SELECT month, count(DISTINCT customer_id) AS active_customers, CAST(sum(monthly_charges) AS DECIMAL(20,2)) AS total_mrr,
       {q.mean('monthly_charges')} AS arpu,
       {q.mean('CASE WHEN tenure = 0 THEN monthly_charges END')} AS arpu_new_customers,
       {q.mean('CASE WHEN tenure = 0 THEN NULL ELSE monthly_charges END')} AS arpu_existing_customers
FROM month_rows GROUP BY month ORDER BY month
"""


def arpu_by_segment(customers: DataFrame) -> DataFrame:
    """Active customers (churn exactly 'No') per contract text and bundle tier:
    count, mean charge, MRR and share of all active customers."""
    active = customers.filter(is_exactly("churn", "No"))
    g = active.groupBy(F.col("contract").alias("contract_type"),
                       bundle_tier(addon_count()).alias("service_bundle_tier")).agg(
        F.count(F.lit(1)).alias("customers"), money_mean(mc()).alias("arpu"),
        F.sum(mc()).cast("decimal(20,2)").alias("total_mrr"))
    g = g.withColumn("_base", F.sum("customers").over(Window.partitionBy()))
    return (g.withColumn("pct_of_customer_base", pct(F.col("customers"), F.col("_base"))).drop("_base"))


ARPU_BY_SEGMENT_SQL = f"""
WITH {q.CUSTOMERS},
g AS (SELECT contract AS contract_type, {q.TIER} AS service_bundle_tier, count(*) AS customers,
             {q.mean('monthly_charges')} AS arpu, CAST(sum(monthly_charges) AS DECIMAL(20,2)) AS total_mrr
      FROM customers WHERE churn = 'No' GROUP BY 1, 2)
SELECT *, {q.pct('customers', 'sum(customers) OVER ()')} AS pct_of_customer_base FROM g ORDER BY total_mrr DESC
"""

# Tenure segments (upper bounds included) and price bands (lower bounds
# included); NULL falls in the last segment and band.
TENURE_SEGMENTS = ((6, "New (0-6mo)"), (24, "Established (7-24mo)"))
LAST_TENURE_SEGMENT = "Veteran (24mo+)"
REVENUE_TIERS = ((30, "Budget (<$30)"), (70, "Standard ($30-70)"))
LAST_REVENUE_TIER = "Premium ($70+)"


def _banded(col, bands, last, upper_inclusive: bool):
    expr = None
    for bound, label in bands:
        cond = (F.col(col) <= bound) if upper_inclusive else (F.col(col) < bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(last))


def tenure_revenue_segments(customers: DataFrame) -> DataFrame:
    """Customers per tenure segment and price band: count, active count,
    retention, mean charge and MRR (churned customers included)."""
    g = customers.groupBy(
        _banded("tenure", TENURE_SEGMENTS, LAST_TENURE_SEGMENT, True).alias("tenure_segment"),
        _banded("monthly_charges", REVENUE_TIERS, LAST_REVENUE_TIER, False).alias("revenue_tier"),
    ).agg(F.count(F.lit(1)).alias("customers"),
          count_where(is_exactly("churn", "No")).alias("active_customers"),
          money_mean(mc()).alias("avg_arpu"),
          F.sum(mc()).cast("decimal(20,2)").alias("total_mrr"))
    return g.select("tenure_segment", "revenue_tier", "customers", "active_customers",
                    pct(F.col("active_customers"), F.col("customers")).alias("retention_rate_pct"),
                    "avg_arpu", "total_mrr")


TENURE_REVENUE_SEGMENTS_SQL = f"""
WITH {q.CUSTOMERS}
SELECT CASE WHEN tenure <= 6 THEN 'New (0-6mo)' WHEN tenure <= 24 THEN 'Established (7-24mo)' ELSE 'Veteran (24mo+)' END AS tenure_segment,
       CASE WHEN monthly_charges < 30 THEN 'Budget (<$30)' WHEN monthly_charges < 70 THEN 'Standard ($30-70)' ELSE 'Premium ($70+)' END AS revenue_tier,
       count(*) AS customers, count(*) FILTER (WHERE churn = 'No') AS active_customers,
       {q.pct("count(*) FILTER (WHERE churn = 'No')", 'count(*)')} AS retention_rate_pct,
       {q.mean('monthly_charges')} AS avg_arpu, CAST(sum(monthly_charges) AS DECIMAL(20,2)) AS total_mrr
FROM customers GROUP BY 1, 2 ORDER BY total_mrr DESC
"""

# Labels of the five revenue groups, highest charges first. Groups 2 and 4
# share a label, so the group number is reported beside it.
QUINTILE_LABELS = ("Top 20% (High Value)", "Next 20%", "Middle 20%", "Next 20%", "Bottom 20%")


def revenue_quintiles(customers: DataFrame, k: int = 5) -> DataFrame:
    """All customers in five equal-count groups by monthly charge (descending,
    NULL first, ties by customer_id), with MRR, share of MRR, mean charge,
    churn rate and mean tenure per group."""
    ranked = tiles(customers.select("customer_id", "monthly_charges", "churn", "tenure"), k,
                   [mc().desc_nulls_first(), F.col("customer_id").asc()], "revenue_quintile")
    g = ranked.groupBy("revenue_quintile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(mc()).alias("total_mrr"),
        money_mean(mc()).alias("avg_arpu"),
        count_where(is_exactly("churn", "Yes")).alias("churned"),
        number_mean("tenure", 1).alias("avg_tenure_months"))
    label = F.element_at(F.array(*[F.lit(x) for x in QUINTILE_LABELS]), F.col("revenue_quintile"))
    g = g.withColumn("all_mrr", F.sum("total_mrr").over(Window.partitionBy()))
    return g.select(
        "revenue_quintile", label.alias("customer_segment"), "customers",
        F.col("total_mrr").cast("decimal(20,2)").alias("total_mrr"),
        money_pct(F.col("total_mrr"), F.col("all_mrr")).alias("pct_of_total_mrr"),
        "avg_arpu",
        pct(F.col("churned"), F.col("customers")).alias("churn_rate_pct"),
        "avg_tenure_months",
    )


REVENUE_QUINTILES_SQL = f"""
WITH {q.CUSTOMERS},
t AS (SELECT *, CAST(ntile(5) OVER (ORDER BY monthly_charges DESC NULLS FIRST, customer_id) AS INTEGER) AS revenue_quintile FROM customers),
g AS (SELECT revenue_quintile, count(*) AS customers, sum(monthly_charges) AS total_mrr, {q.mean('monthly_charges')} AS avg_arpu,
             count(*) FILTER (WHERE churn = 'Yes') AS churned, {q.mean('tenure', 1, 10, money=False)} AS avg_tenure_months
      FROM t GROUP BY 1)
SELECT revenue_quintile,
       CASE revenue_quintile WHEN 1 THEN 'Top 20% (High Value)' WHEN 2 THEN 'Next 20%' WHEN 3 THEN 'Middle 20%'
            WHEN 4 THEN 'Next 20%' ELSE 'Bottom 20%' END AS customer_segment,
       customers, CAST(total_mrr AS DECIMAL(20,2)) AS total_mrr,
       {q.round_div(f"100 * {q.cents('total_mrr')}", q.cents('sum(total_mrr) OVER ()'), 2, 10)} AS pct_of_total_mrr,
       avg_arpu, {q.pct('churned', 'customers')} AS churn_rate_pct, avg_tenure_months
FROM g ORDER BY 1
"""
