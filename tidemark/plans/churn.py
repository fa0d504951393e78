"""Churn reports.

``churn_monthly`` reads month rows; the others read customers
(:func:`tidemark.operators.history.latest_customers`: each customer's latest
extract). Churned means churn is exactly 'Yes': other case, padding or NULL
is not churn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import count_where, money_mean, money_pct, number_mean, pct
from tidemark.functions.columns import addon_count, bundle_tier, is_exactly
from tidemark.functions.ratios import cents, rounded_div, sum_if
from tidemark.plans import sqlbits as q


def mc():
    return F.col("monthly_charges")


def churned():
    return is_exactly("churn", "Yes")


def churn_monthly(rows: DataFrame, from_month: str = "2021-02-01") -> DataFrame:
    """Per month from ``from_month``: customers and MRR of all the month's rows
    (churn rows and new customers included), churned customers and MRR, logo
    and revenue churn rates and the mean churned MRR."""
    kept = rows.filter(F.col("extract_date") >= F.lit(from_month).cast("date"))
    per_customer = kept.groupBy("month", "customer_id").agg(
        F.sum(mc()).alias("mrr"),
        F.max(churned()).alias("churned"),
        sum_if(churned(), mc()).alias("churned_mrr"),
    )
    monthly = per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers_start"),
        F.sum("mrr").alias("starting_mrr"),
        count_where(F.col("churned")).alias("churned_customers"),
        F.coalesce(F.sum("churned_mrr"), F.lit(0)).alias("churned_mrr"),
    )
    return monthly.select(
        "month", "active_customers_start",
        F.col("starting_mrr").cast("decimal(20,2)").alias("starting_mrr"),
        "churned_customers",
        F.col("churned_mrr").cast("decimal(20,2)").alias("churned_mrr"),
        pct(F.col("churned_customers"), F.col("active_customers_start")).alias("logo_churn_rate_pct"),
        money_pct(F.col("churned_mrr"), F.col("starting_mrr")).alias("revenue_churn_rate_pct"),
        rounded_div(cents(F.col("churned_mrr")), F.col("churned_customers") * 100, 2, 14)
        .alias("avg_churned_customer_mrr"),
    )


CHURN_MONTHLY_SQL = f"""
WITH {q.MONTH_ROWS},
monthly AS (
  SELECT month, count(DISTINCT customer_id) AS active_customers_start, sum(monthly_charges) AS starting_mrr,
         count(DISTINCT CASE WHEN churn = 'Yes' THEN customer_id END) AS churned_customers,
         coalesce(sum(CASE WHEN churn = 'Yes' THEN monthly_charges END), 0) AS churned_mrr
  FROM month_rows WHERE month_start >= DATE '2021-02-01' GROUP BY month)
SELECT month, active_customers_start, CAST(starting_mrr AS DECIMAL(20,2)) AS starting_mrr, churned_customers,
       CAST(churned_mrr AS DECIMAL(20,2)) AS churned_mrr,
       {q.pct('churned_customers', 'active_customers_start')} AS logo_churn_rate_pct,
       {q.round_div(f"100 * {q.cents('churned_mrr')}", q.cents('starting_mrr'), 2, 10)} AS revenue_churn_rate_pct,
       {q.round_div(q.cents('churned_mrr'), 'churned_customers * 100', 2, 14)} AS avg_churned_customer_mrr
FROM monthly ORDER BY month
"""


def churn_gross(customers: DataFrame) -> DataFrame:
    """One all-time row: customers, churned customers, churn rate, MRR of all
    customers (churned included) and of churned ones. Sums over no rows are
    NULL."""
    return customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_where(churned()).alias("churned_customers"),
        F.sum(mc()).alias("total_mrr"),
        F.sum(F.when(churned(), mc())).alias("churned_mrr"),
    ).select(
        "total_customers", "churned_customers",
        pct(F.col("churned_customers"), F.col("total_customers")).alias("gross_churn_rate_pct"),
        F.col("total_mrr").cast("decimal(20,2)").alias("total_mrr"),
        F.col("churned_mrr").cast("decimal(20,2)").alias("churned_mrr"),
        money_pct(F.col("churned_mrr"), F.col("total_mrr")).alias("revenue_churn_rate_pct"),
    )


CHURN_GROSS_SQL = f"""
WITH {q.CUSTOMERS},
t AS (SELECT count(*) AS total_customers, count(*) FILTER (WHERE churn = 'Yes') AS churned_customers,
             sum(monthly_charges) AS total_mrr, sum(monthly_charges) FILTER (WHERE churn = 'Yes') AS churned_mrr
      FROM customers)
SELECT total_customers, churned_customers, {q.pct('churned_customers', 'total_customers')} AS gross_churn_rate_pct,
       CAST(total_mrr AS DECIMAL(20,2)) AS total_mrr, CAST(churned_mrr AS DECIMAL(20,2)) AS churned_mrr,
       {q.round_div(f"100 * {q.cents('churned_mrr')}", q.cents('total_mrr'), 2, 10)} AS revenue_churn_rate_pct
FROM t
"""


def churn_by_contract(customers: DataFrame) -> DataFrame:
    """Per contract text: customers, churned, churn rate, mean tenure and charge."""
    return (customers.groupBy(F.col("contract").alias("contract_type"))
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 count_where(churned()).alias("churned_customers"),
                 number_mean("tenure", 1).alias("avg_tenure_months"),
                 money_mean(mc()).alias("avg_monthly_charges"))
            .select("contract_type", "total_customers", "churned_customers",
                    pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"),
                    "avg_tenure_months", "avg_monthly_charges"))


CHURN_BY_CONTRACT_SQL = f"""
WITH {q.CUSTOMERS}
SELECT contract AS contract_type, count(*) AS total_customers, count(*) FILTER (WHERE churn = 'Yes') AS churned_customers,
       {q.pct("count(*) FILTER (WHERE churn = 'Yes')", 'count(*)')} AS churn_rate_pct,
       {q.mean('tenure', 1, 10, money=False)} AS avg_tenure_months,
       {q.mean('monthly_charges')} AS avg_monthly_charges
FROM customers GROUP BY contract ORDER BY churn_rate_pct DESC
"""


def churn_by_tier(customers: DataFrame) -> DataFrame:
    """Per bundle tier: customers, churned, churn rate, mean add-ons and charge."""
    return (customers.withColumn("addons", addon_count())
            .groupBy(bundle_tier(F.col("addons")).alias("service_bundle_tier"))
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 count_where(churned()).alias("churned_customers"),
                 number_mean("addons", 1).alias("avg_addons"),
                 money_mean(mc()).alias("avg_monthly_charges"))
            .select("service_bundle_tier", "total_customers", "churned_customers",
                    pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"),
                    "avg_addons", "avg_monthly_charges"))


CHURN_BY_TIER_SQL = f"""
WITH {q.CUSTOMERS},
c AS (SELECT *, {q.ADDON_COUNT} AS addons, {q.TIER} AS service_bundle_tier FROM customers)
SELECT service_bundle_tier, count(*) AS total_customers, count(*) FILTER (WHERE churn = 'Yes') AS churned_customers,
       {q.pct("count(*) FILTER (WHERE churn = 'Yes')", 'count(*)')} AS churn_rate_pct,
       {q.mean('addons', 1, 10, money=False)} AS avg_addons,
       {q.mean('monthly_charges')} AS avg_monthly_charges
FROM c GROUP BY service_bundle_tier ORDER BY churn_rate_pct DESC
"""


def churn_by_demographics(customers: DataFrame) -> DataFrame:
    """Per combination of senior, partner and dependents flags (at most 8 rows)."""
    return (customers.groupBy(
        F.col("senior_citizen").eqNullSafe(F.lit(1)).alias("is_senior_citizen"),
        is_exactly("partner", "Yes").alias("has_partner"),
        is_exactly("dependents", "Yes").alias("has_dependents"))
        .agg(F.count(F.lit(1)).alias("total_customers"), count_where(churned()).alias("churned_customers"))
        .withColumn("churn_rate_pct", pct(F.col("churned_customers"), F.col("total_customers"))))


CHURN_BY_DEMOGRAPHICS_SQL = f"""
WITH {q.CUSTOMERS}
SELECT coalesce(senior_citizen = 1, false) AS is_senior_citizen, {q.yes('partner')} AS has_partner,
       {q.yes('dependents')} AS has_dependents, count(*) AS total_customers,
       count(*) FILTER (WHERE churn = 'Yes') AS churned_customers,
       {q.pct("count(*) FILTER (WHERE churn = 'Yes')", 'count(*)')} AS churn_rate_pct
FROM customers GROUP BY 1, 2, 3 ORDER BY churn_rate_pct DESC
"""

# Tenure bands of churned customers: upper bounds included; NULL falls in the last band.
TENURE_BRACKETS = ((3, "0-3 months"), (6, "4-6 months"), (12, "7-12 months"), (24, "13-24 months"))
LAST_BRACKET = "24+ months"


def tenure_bracket(tenure: str = "tenure"):
    expr = None
    for bound, label in TENURE_BRACKETS:
        cond = F.col(tenure) <= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LAST_BRACKET))


def tenure_bracket_order(tenure: str = "tenure"):
    expr = None
    for i, (bound, _) in enumerate(TENURE_BRACKETS):
        cond = F.col(tenure) <= bound
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(TENURE_BRACKETS)))


def time_to_churn(customers: DataFrame) -> DataFrame:
    """Churned customers per tenure band, their share of all churned customers
    and their mean monthly and total charges."""
    from tidemark.functions.columns import total_charges_amount
    churned_rows = customers.filter(churned()).select(
        tenure_bracket().alias("tenure_bracket"), tenure_bracket_order().alias("band"), mc(),
        total_charges_amount().alias("tc"))
    bands = churned_rows.groupBy("tenure_bracket", "band").agg(
        F.count(F.lit(1)).alias("churned_customers"),
        money_mean(mc()).alias("avg_monthly_charges"),
        money_mean("tc").alias("avg_total_charges"))
    bands = bands.withColumn("_all", F.sum("churned_customers").over(Window.partitionBy()))
    all_churned = F.col("_all")
    return bands.select(
        "tenure_bracket", "churned_customers",
        pct(F.col("churned_customers"), all_churned).alias("pct_of_churned"),
        "avg_monthly_charges", "avg_total_charges", "band",
    ).drop("band")


TIME_TO_CHURN_SQL = f"""
WITH {q.CUSTOMERS},
c AS (SELECT CASE WHEN tenure <= 3 THEN '0-3 months' WHEN tenure <= 6 THEN '4-6 months'
                  WHEN tenure <= 12 THEN '7-12 months' WHEN tenure <= 24 THEN '13-24 months' ELSE '24+ months' END AS tenure_bracket,
             monthly_charges, {q.TC_AMOUNT} AS tc
      FROM customers WHERE churn = 'Yes'),
b AS (SELECT tenure_bracket, count(*) AS churned_customers, {q.mean('monthly_charges')} AS avg_monthly_charges,
             {q.mean('tc')} AS avg_total_charges FROM c GROUP BY 1)
SELECT tenure_bracket, churned_customers, {q.pct('churned_customers', 'sum(churned_customers) OVER ()')} AS pct_of_churned,
       avg_monthly_charges, avg_total_charges
FROM b ORDER BY 1
"""

RISK_TENURE_MAX = 6


def churn_risk_segments(customers: DataFrame) -> DataFrame:
    """Rule-based risk from three signals: month-to-month contract, tenure of
    at most 6 months, Basic tier. All three: High Risk; one or two: Medium
    Risk; none: Low Risk."""
    signals = (is_exactly("contract", "Month-to-month").cast("int")
               + F.coalesce(F.col("tenure") <= RISK_TENURE_MAX, F.lit(False)).cast("int")
               + (bundle_tier(addon_count()) == "Basic").cast("int"))
    segment = F.when(signals == 3, "High Risk").when(signals >= 1, "Medium Risk").otherwise("Low Risk")
    return (customers.groupBy(segment.alias("risk_segment"))
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 count_where(churned()).alias("churned_customers"),
                 F.sum(mc()).cast("decimal(20,2)").alias("total_mrr"),
                 number_mean("tenure", 1).alias("avg_tenure"))
            .select("risk_segment", "total_customers", "churned_customers",
                    pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"),
                    "total_mrr", "avg_tenure"))


CHURN_RISK_SEGMENTS_SQL = f"""
WITH {q.CUSTOMERS},
c AS (SELECT *, CAST(coalesce(contract = 'Month-to-month', false) AS INTEGER)
                + CAST(coalesce(tenure <= 6, false) AS INTEGER)
                + CAST(({q.ADDON_COUNT}) <= 2 AS INTEGER) AS signals FROM customers)
SELECT CASE WHEN signals = 3 THEN 'High Risk' WHEN signals >= 1 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_segment,
       count(*) AS total_customers, count(*) FILTER (WHERE churn = 'Yes') AS churned_customers,
       {q.pct("count(*) FILTER (WHERE churn = 'Yes')", 'count(*)')} AS churn_rate_pct,
       CAST(sum(monthly_charges) AS DECIMAL(20,2)) AS total_mrr,
       {q.mean('tenure', 1, 10, money=False)} AS avg_tenure
FROM c GROUP BY 1 ORDER BY churn_rate_pct DESC
"""
