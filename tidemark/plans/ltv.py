"""Lifetime value reports.

Historical LTV is a churned customer's total charges (``total_charges`` read
as a number: empty or one space is 0, NULL or text that is not a plain
decimal number is NULL). Predicted LTV is mean revenue per customer divided
by a churn rate, computed from unrounded parts as one exact fraction.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import count_where, money_mean, number_mean, pct
from tidemark.functions.columns import addon_count, bundle_tier, is_exactly, month_label, total_charges_amount
from tidemark.functions.ratios import cents, rounded_div
from tidemark.operators.history import combine_aggregates
from tidemark.operators.ranking import exact_median, tiles
from tidemark.plans import sqlbits as q


def mc():
    return F.col("monthly_charges")


def churned():
    return is_exactly("churn", "Yes")


def ltv_col():
    return F.col("ltv")


def with_ltv(customers: DataFrame) -> DataFrame:
    return customers.withColumn("ltv", total_charges_amount())


def ltv_historical(customers: DataFrame) -> DataFrame:
    """One row over churned customers: count, mean, minimum, maximum and exact
    median LTV (mean of the two middle values for an even count), mean
    lifetime and mean monthly charge. The median is found by global position
    (see :mod:`tidemark.operators.ranking`), not by gathering values in one
    task."""
    churned_rows = with_ltv(customers).filter(churned())
    stats = churned_rows.agg(
        F.count(F.lit(1)).alias("customer_count"),
        money_mean(ltv_col()).alias("avg_ltv"),
        number_mean("tenure", 1).alias("avg_lifetime_months"),
        money_mean(mc()).alias("avg_monthly_charges"),
        F.min(ltv_col()).try_cast("decimal(10,2)").alias("min_ltv"),
        F.max(ltv_col()).try_cast("decimal(10,2)").alias("max_ltv"),
    )
    middle = exact_median(churned_rows, "ltv").select(
        rounded_div(cents(F.col("mid_sum")), F.col("mid_count") * 100, 2, 14).alias("median_ltv"))
    return combine_aggregates(stats, middle).select(
        F.lit("Churned Customers").alias("customer_group"), "customer_count", "avg_ltv", "avg_lifetime_months",
        "avg_monthly_charges", "min_ltv", "max_ltv", "median_ltv")


LTV_HISTORICAL_SQL = f"""
WITH {q.CUSTOMERS},
c AS (SELECT *, {q.TC_AMOUNT} AS ltv FROM customers WHERE churn = 'Yes'),
med AS (SELECT sum(ltv) AS mid_sum, count(*) AS mid_count FROM (
          SELECT ltv, row_number() OVER (ORDER BY ltv) AS pos, count(*) OVER () AS n FROM c WHERE ltv IS NOT NULL)
        WHERE pos IN ((n + 1) // 2, (n + 2) // 2))
SELECT 'Churned Customers' AS customer_group, count(*) AS customer_count, {q.mean('ltv')} AS avg_ltv,
       {q.mean('tenure', 1, 10, money=False)} AS avg_lifetime_months, {q.mean('monthly_charges')} AS avg_monthly_charges,
       CAST(min(ltv) AS DECIMAL(10,2)) AS min_ltv, CAST(max(ltv) AS DECIMAL(10,2)) AS max_ltv,
       (SELECT {q.round_div(q.cents('mid_sum'), 'mid_count * 100', 2, 14)} FROM med) AS median_ltv
FROM c
"""


def ltv_by_cohort(customers: DataFrame) -> DataFrame:
    """Churned customers per start cohort (no cut-off): count, mean LTV,
    lifetime and charge."""
    c = (with_ltv(customers).filter(churned() & (F.col("tenure") >= 0))
         .withColumn("cohort_month", F.add_months(F.trunc("extract_date", "month"), -F.col("tenure"))))
    return (c.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("churned_count"), money_mean(ltv_col()).alias("avg_ltv"),
        number_mean("tenure", 1).alias("avg_lifetime_months"), money_mean(mc()).alias("avg_monthly_charges"))
        .select(month_label("cohort_month").alias("cohort"), "churned_count", "avg_ltv", "avg_lifetime_months",
                "avg_monthly_charges"))


LTV_BY_COHORT_SQL = f"""
WITH {q.CUSTOMERS},
c AS (SELECT *, {q.TC_AMOUNT} AS ltv,
             CAST(CAST(date_trunc('month', extract_date) AS DATE) - to_months(tenure) AS DATE) AS cohort_month
      FROM customers WHERE churn = 'Yes' AND tenure >= 0)
SELECT strftime(cohort_month, '%Y-%m') AS cohort, count(*) AS churned_count, {q.mean('ltv')} AS avg_ltv,
       {q.mean('tenure', 1, 10, money=False)} AS avg_lifetime_months, {q.mean('monthly_charges')} AS avg_monthly_charges
FROM c GROUP BY cohort_month ORDER BY 1
"""


def ltv_predictive(rows: DataFrame, month: str = "2024-01") -> DataFrame:
    """For one month: mean charge of its rows (ARPU), the share of its distinct
    customers with a churn row, and ARPU / that share. No row if the month has
    no rows; predicted LTV is NULL when nobody churned."""
    first = F.lit(f"{month}-01").cast("date")
    in_month = rows.filter((F.col("extract_date") >= first) & (F.col("extract_date") < F.add_months(first, 1)))
    per_customer = in_month.groupBy("month_start", "customer_id").agg(
        F.sum(mc()).alias("mc_sum"), F.count(mc()).alias("mc_count"), F.max(churned()).alias("churned"))
    m = per_customer.groupBy("month_start").agg(
        F.sum("mc_sum").alias("mc_sum"), F.sum("mc_count").alias("mc_count"),
        F.count(F.lit(1)).alias("customers"), count_where(F.col("churned")).alias("churned"))
    return m.select(
        F.col("month_start").alias("snapshot_date"),
        rounded_div(cents(F.col("mc_sum")), F.col("mc_count") * 100, 2, 14).alias("arpu"),
        pct(F.col("churned"), F.col("customers")).alias("monthly_churn_rate_pct"),
        rounded_div(cents(F.col("mc_sum")) * F.col("customers"), F.col("mc_count") * F.col("churned") * 100, 2, 20)
        .alias("predicted_ltv"))


LTV_PREDICTIVE_SQL = f"""
WITH {q.MONTH_ROWS},
m AS (SELECT month_start, sum({q.cents('monthly_charges')}) AS mc_cents, count(monthly_charges) AS mc_count,
             count(DISTINCT customer_id) AS customers,
             count(DISTINCT CASE WHEN churn = 'Yes' THEN customer_id END) AS churned
      FROM month_rows WHERE month = '2024-01' GROUP BY month_start)
SELECT month_start AS snapshot_date, {q.round_div('mc_cents', 'mc_count * 100', 2, 14)} AS arpu,
       {q.pct('churned', 'customers')} AS monthly_churn_rate_pct,
       {q.round_div('mc_cents * customers', 'mc_count * churned * 100', 2, 20)} AS predicted_ltv
FROM m
"""


def _ltv_by(customers: DataFrame, key, name: str, with_lifetime: bool) -> DataFrame:
    c = with_ltv(customers).withColumn(name, key)
    aggs = [
        F.count(F.lit(1)).alias("customer_count"),
        count_where(churned()).alias("churned_count"),
        money_mean(F.when(churned(), ltv_col())).alias("avg_ltv_churned"),
    ]
    if with_lifetime:
        aggs.append(number_mean(F.when(churned(), F.col("tenure")), 1).alias("avg_lifetime_months_churned"))
    aggs += [money_mean(mc()).alias("avg_monthly_charges"), F.sum(mc()).alias("mc_sum"), F.count(mc()).alias("mc_count")]
    g = c.groupBy(name).agg(*aggs)
    predicted = rounded_div(cents(F.col("mc_sum")) * F.col("customer_count"),
                            F.col("mc_count") * F.col("churned_count") * 100, 2, 20)
    cols = [name, "customer_count", "churned_count", "avg_ltv_churned"]
    if with_lifetime:
        cols.append("avg_lifetime_months_churned")
    cols += ["avg_monthly_charges",
             pct(F.col("churned_count"), F.col("customer_count")).alias("churn_rate_pct"),
             predicted.alias("predicted_ltv")]
    return g.select(*cols)


def ltv_by_contract(customers: DataFrame) -> DataFrame:
    """Per contract text: historical LTV of churned customers and predicted LTV
    = mean charge / all-time churn rate (NULL without churn)."""
    return _ltv_by(customers, F.col("contract"), "contract_type", True)


def ltv_by_tier(customers: DataFrame) -> DataFrame:
    """Per bundle tier: historical LTV of churned customers and predicted LTV."""
    return _ltv_by(customers, bundle_tier(addon_count()), "service_bundle_tier", False)


def _ltv_by_sql(key: str, name: str, with_lifetime: bool) -> str:
    lifetime = (f"{q.mean('CASE WHEN churn = ' + chr(39) + 'Yes' + chr(39) + ' THEN tenure END', 1, 10, money=False)} "
                "AS avg_lifetime_months_churned, ") if with_lifetime else ""
    return f"""
WITH {q.CUSTOMERS},
c AS (SELECT *, {q.TC_AMOUNT} AS ltv, {key} AS {name} FROM customers)
SELECT {name}, count(*) AS customer_count, count(*) FILTER (WHERE churn = 'Yes') AS churned_count,
       {q.mean("CASE WHEN churn = 'Yes' THEN ltv END")} AS avg_ltv_churned, {lifetime}
       {q.mean('monthly_charges')} AS avg_monthly_charges,
       {q.pct("count(*) FILTER (WHERE churn = 'Yes')", 'count(*)')} AS churn_rate_pct,
       {q.round_div(f"sum({q.cents('monthly_charges')}) * count(*)", "count(monthly_charges) * count(*) FILTER (WHERE churn = 'Yes') * 100", 2, 20)} AS predicted_ltv
FROM c GROUP BY {name} ORDER BY predicted_ltv DESC NULLS LAST
"""


LTV_BY_CONTRACT_SQL = _ltv_by_sql("contract", "contract_type", True)
LTV_BY_TIER_SQL = _ltv_by_sql(q.TIER, "service_bundle_tier", False)


def ltv_deciles(customers: DataFrame, k: int = 10) -> DataFrame:
    """Churned customers cut into k equal-count groups by LTV (ascending, NULL
    last, ties by customer_id), with range, mean and total per group."""
    churned_rows = with_ltv(customers).filter(churned()).select("customer_id", "ltv")
    tiled = tiles(churned_rows, k, [ltv_col().asc_nulls_last(), F.col("customer_id").asc()], "ltv_decile")
    return (tiled.groupBy("ltv_decile").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.min(ltv_col()).try_cast("decimal(10,2)").alias("min_ltv"),
        F.max(ltv_col()).try_cast("decimal(10,2)").alias("max_ltv"),
        money_mean(ltv_col()).alias("avg_ltv"),
        F.sum(ltv_col()).cast("decimal(20,2)").alias("total_revenue")))


LTV_DECILES_SQL = f"""
WITH {q.CUSTOMERS},
c AS (SELECT customer_id, {q.TC_AMOUNT} AS ltv FROM customers WHERE churn = 'Yes'),
t AS (SELECT *, CAST(ntile(10) OVER (ORDER BY ltv ASC NULLS LAST, customer_id) AS INTEGER) AS ltv_decile FROM c)
SELECT ltv_decile, count(*) AS customer_count, CAST(min(ltv) AS DECIMAL(10,2)) AS min_ltv,
       CAST(max(ltv) AS DECIMAL(10,2)) AS max_ltv, {q.mean('ltv')} AS avg_ltv,
       CAST(sum(ltv) AS DECIMAL(20,2)) AS total_revenue
FROM t GROUP BY 1 ORDER BY 1
"""


def ltv_cac(customers: DataFrame, cac: float | Decimal | None = None) -> DataFrame:
    """One row: mean LTV of churned customers, mean charge of all customers,
    churn rate, and the ltv_col() to acquisition cost ratio when ``cac`` (a cost per
    customer) is given and not zero."""
    c = with_ltv(customers)
    exact = None if cac is None else Decimal(str(cac))
    shown = None if exact is None else exact.quantize(Decimal("0.01"), ROUND_HALF_UP)
    cac_col = F.lit(shown).cast("decimal(14,2)")
    # The ratio uses the cost as given: both sides are scaled until it is a whole number.
    places = 2 if exact is None else max(2, -exact.as_tuple().exponent)
    whole_cac = F.lit(None if exact is None else int(exact.scaleb(places))).cast("decimal(20,0)")
    churned_ltv = F.when(churned(), ltv_col())
    return c.agg(
        money_mean(churned_ltv).alias("avg_ltv"),
        money_mean(mc()).alias("avg_arpu"),
        pct(count_where(churned()), F.count(F.lit(1))).alias("churn_rate_pct"),
        rounded_div(cents(F.sum(churned_ltv)) * 10 ** (places - 2), F.count(churned_ltv) * whole_cac, 2, 14).alias("ltv_cac_ratio"),
    ).select(F.lit("Overall").alias("segment"), "avg_ltv", "avg_arpu", "churn_rate_pct",
             cac_col.alias("cac"), "ltv_cac_ratio")


LTV_CAC_SQL = f"""
WITH {q.CUSTOMERS},
c AS (SELECT *, {q.TC_AMOUNT} AS ltv FROM customers)
SELECT 'Overall' AS segment, {q.mean("CASE WHEN churn = 'Yes' THEN ltv END")} AS avg_ltv,
       {q.mean('monthly_charges')} AS avg_arpu,
       {q.pct("count(*) FILTER (WHERE churn = 'Yes')", 'count(*)')} AS churn_rate_pct,
       CAST(NULL AS DECIMAL(14,2)) AS cac, CAST(NULL AS DECIMAL(14,2)) AS ltv_cac_ratio
FROM c
"""


def cac_monthly(rows: DataFrame, customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Per month with spend rows: spend and leads (identical rows once), new
    customers (distinct customers with a tenure-0 row that month), cost per new
    customer, cost per lead and overall LTV (as in :func:`ltv_cac`) over CAC."""
    s = (spend.dropDuplicates()
         .groupBy(F.trunc("spend_month", "month").alias("month_start"))
         .agg(F.coalesce(F.sum("spend"), F.lit(0)).alias("total_spend"),
              F.coalesce(F.sum("leads"), F.lit(0)).cast("long").alias("total_leads")))
    new = (rows.filter(F.col("tenure") == 0).groupBy("month_start")
           .agg(F.count_distinct("customer_id").alias("new_customers")))
    c = with_ltv(customers)
    churned_ltv = F.when(churned(), ltv_col())
    overall = c.agg(cents(F.sum(churned_ltv)).alias("ltv_cents"), F.count(churned_ltv).alias("ltv_count"))
    # The overall LTV is attached to every month through a window over the
    # monthly table (one row per spend month, a small bounded table) rather
    # than a join against a constant key.
    months = s.join(new, "month_start", "left").withColumn("_overall", F.lit(False))
    totals = overall.withColumn("_overall", F.lit(True))
    stacked = months.unionByName(totals, allowMissingColumns=True)
    everything = Window.partitionBy()
    joined = (stacked.withColumn("ltv_cents", F.max("ltv_cents").over(everything))
              .withColumn("ltv_count", F.max("ltv_count").over(everything))
              .filter(~F.col("_overall")))
    new_customers = F.coalesce(F.col("new_customers"), F.lit(0)).cast("long")
    spend_cents = cents(F.col("total_spend"))
    return joined.select(
        month_label("month_start").alias("month"),
        F.col("total_spend").cast("decimal(22,2)").alias("total_spend"), "total_leads",
        new_customers.alias("new_customers"),
        rounded_div(spend_cents, new_customers * 100, 2, 20).alias("cac"),
        rounded_div(spend_cents, F.col("total_leads") * 100, 2, 20).alias("cost_per_lead"),
        F.when((spend_cents != 0) & (new_customers > 0), rounded_div(F.col("ltv_cents") * new_customers, F.col("ltv_count") * spend_cents, 2, 20))
        .alias("ltv_cac_ratio"),
    )


CAC_MONTHLY_SQL = f"""
WITH {q.MONTH_ROWS}, {q.CUSTOMERS},
s AS (SELECT CAST(date_trunc('month', spend_month) AS DATE) AS month_start, coalesce(sum(spend), 0) AS total_spend,
             CAST(coalesce(sum(leads), 0) AS BIGINT) AS total_leads
      FROM (SELECT DISTINCT * FROM acquisition_spend) GROUP BY 1),
n AS (SELECT month_start, count(DISTINCT customer_id) AS new_customers FROM month_rows WHERE tenure = 0 GROUP BY 1),
o AS (SELECT sum({q.cents(q.TC_AMOUNT)}) AS ltv_cents, count({q.TC_AMOUNT}) AS ltv_count FROM customers WHERE churn = 'Yes'),
j AS (SELECT s.*, coalesce(n.new_customers, 0) AS new_customers, o.* FROM s LEFT JOIN n USING (month_start), o)
SELECT strftime(month_start, '%Y-%m') AS month, CAST(total_spend AS DECIMAL(22,2)) AS total_spend, total_leads, new_customers,
       {q.round_div(q.cents('total_spend'), 'new_customers * 100', 2, 20)} AS cac,
       {q.round_div(q.cents('total_spend'), 'total_leads * 100', 2, 20)} AS cost_per_lead,
       CASE WHEN total_spend <> 0 AND new_customers > 0 THEN {q.round_div('ltv_cents * new_customers', f"ltv_count * {q.cents('total_spend')}", 2, 20)} END AS ltv_cac_ratio
FROM j ORDER BY 1
"""
