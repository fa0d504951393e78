"""Cohort reports.

A month row's cohort is the first day of its extract month minus tenure
months, and its age is its tenure; rows with a NULL or negative tenure have no
cohort. ``cohort_summary`` reads customers (each one's latest row) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import count_where, money_mean, number_mean, pct
from tidemark.functions.columns import addon_count, is_exactly, month_label, total_charges_amount
from tidemark.functions.ratios import cents, rounded_div
from tidemark.operators.history import cohort_rows
from tidemark.plans import sqlbits as q


def mc():
    return F.col("monthly_charges")

FROM_COHORT = "2021-01-01"
MILESTONES = (1, 3, 6, 12)

COHORT_ROWS = f"""cohort_rows AS (
  SELECT *, CAST(month_start - to_months(tenure) AS DATE) AS cohort_month, tenure AS age
  FROM month_rows WHERE tenure >= 0
)"""


def cohort_retention(rows: DataFrame, from_cohort: str = FROM_COHORT) -> DataFrame:
    """Per cohort and age with rows: distinct active customers and their share
    of the cohort size (distinct customers with any row in the cohort)."""
    c = cohort_rows(rows, from_cohort)
    sizes = c.groupBy("cohort_month").agg(F.count_distinct("customer_id").alias("cohort_size"))
    cells = c.groupBy("cohort_month", "age").agg(F.count_distinct("customer_id").alias("active_customers"))
    return (cells.join(sizes, "cohort_month")
            .select(month_label("cohort_month").alias("cohort"), "cohort_size",
                    F.col("age").cast("int").alias("month"), "active_customers",
                    pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct")))


COHORT_RETENTION_SQL = f"""
WITH {q.MONTH_ROWS}, {COHORT_ROWS},
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohort_rows
          WHERE cohort_month >= DATE '2021-01-01' GROUP BY 1),
cells AS (SELECT cohort_month, age, count(DISTINCT customer_id) AS active_customers FROM cohort_rows
          WHERE cohort_month >= DATE '2021-01-01' GROUP BY 1, 2)
SELECT strftime(cells.cohort_month, '%Y-%m') AS cohort, cohort_size, CAST(age AS INTEGER) AS month, active_customers,
       {q.pct('active_customers', 'cohort_size')} AS retention_pct
FROM cells JOIN sizes USING (cohort_month) ORDER BY 1, 3
"""


def cohort_retention_pivot(rows: DataFrame, from_cohort: str = FROM_COHORT,
                           milestones: tuple[int, ...] = MILESTONES) -> DataFrame:
    """One row per cohort with rows at age 0: its size (distinct customers at
    age 0) and retention at each milestone age, to one place; NULL where the
    cohort has no row at that age."""
    ages = (0, *milestones)
    cells = (cohort_rows(rows, from_cohort).filter(F.col("age").isin(*ages))
             .groupBy("cohort_month", "age").agg(F.count_distinct("customer_id").alias("active")))
    grid = cells.groupBy("cohort_month").pivot("age", list(ages)).agg(F.max("active"))
    return (grid.filter(F.col("0").isNotNull())
            .select(month_label("cohort_month").alias("cohort"), F.col("0").alias("cohort_size"),
                    *[pct(F.col(str(k)), F.col("0"), 1, 10).alias(f"month_{k}_retention") for k in milestones]))


COHORT_RETENTION_PIVOT_SQL = f"""
WITH {q.MONTH_ROWS}, {COHORT_ROWS},
cells AS (SELECT cohort_month, age, count(DISTINCT customer_id) AS active FROM cohort_rows
          WHERE cohort_month >= DATE '2021-01-01' GROUP BY 1, 2),
base AS (SELECT cohort_month, active AS cohort_size FROM cells WHERE age = 0)
SELECT strftime(b.cohort_month, '%Y-%m') AS cohort, b.cohort_size,
       {q.pct('m1.active', 'b.cohort_size', 1)} AS month_1_retention,
       {q.pct('m3.active', 'b.cohort_size', 1)} AS month_3_retention,
       {q.pct('m6.active', 'b.cohort_size', 1)} AS month_6_retention,
       {q.pct('m12.active', 'b.cohort_size', 1)} AS month_12_retention
FROM base b
LEFT JOIN cells m1 ON m1.cohort_month = b.cohort_month AND m1.age = 1
LEFT JOIN cells m3 ON m3.cohort_month = b.cohort_month AND m3.age = 3
LEFT JOIN cells m6 ON m6.cohort_month = b.cohort_month AND m6.age = 6
LEFT JOIN cells m12 ON m12.cohort_month = b.cohort_month AND m12.age = 12
ORDER BY 1
"""


def _cohort_mrr_cells(rows: DataFrame, from_cohort: str, max_age: int | None = None) -> DataFrame:
    c = cohort_rows(rows, from_cohort)
    if max_age is not None:
        c = c.filter(F.col("age") <= max_age)
    cells = c.groupBy("cohort_month", "age").agg(F.sum(mc()).alias("cohort_mrr"))
    by_cohort = Window.partitionBy("cohort_month")
    return (cells
            .withColumn("starting_mrr", F.max(F.when(F.col("age") == 0, F.col("cohort_mrr"))).over(by_cohort))
            .withColumn("has_start", F.max((F.col("age") == 0).cast("int")).over(by_cohort))
            .filter(F.col("has_start") == 1))


def cohort_revenue_retention(rows: DataFrame, from_cohort: str = FROM_COHORT) -> DataFrame:
    """Per cohort and age: the cohort's MRR at that age against its MRR at age
    0. Cohorts without rows at age 0 are dropped."""
    cells = _cohort_mrr_cells(rows, from_cohort)
    return cells.select(
        month_label("cohort_month").alias("cohort"), F.col("age").cast("int").alias("month"),
        F.col("cohort_mrr").cast("decimal(20,2)").alias("cohort_mrr"),
        F.col("starting_mrr").cast("decimal(20,2)").alias("starting_mrr"),
        rounded_div(cents(F.col("cohort_mrr")) * 100, cents(F.col("starting_mrr")), 2, 10).alias("revenue_retention_pct"),
    )


COHORT_REVENUE_RETENTION_SQL = f"""
WITH {q.MONTH_ROWS}, {COHORT_ROWS},
cells AS (SELECT cohort_month, age, sum(monthly_charges) AS cohort_mrr FROM cohort_rows
          WHERE cohort_month >= DATE '2021-01-01' GROUP BY 1, 2),
base AS (SELECT cohort_month, cohort_mrr AS starting_mrr FROM cells WHERE age = 0)
SELECT strftime(cells.cohort_month, '%Y-%m') AS cohort, CAST(age AS INTEGER) AS month,
       CAST(cohort_mrr AS DECIMAL(20,2)) AS cohort_mrr, CAST(starting_mrr AS DECIMAL(20,2)) AS starting_mrr,
       {q.round_div(f"100 * {q.cents('cohort_mrr')}", q.cents('starting_mrr'), 2, 10)} AS revenue_retention_pct
FROM cells JOIN base USING (cohort_month) ORDER BY 1, 2
"""


def nrr_by_cohort(rows: DataFrame, from_cohort: str = FROM_COHORT, horizon: int = 12) -> DataFrame:
    """Per cohort and age up to ``horizon``: the cohort's MRR at that age
    against its starting MRR (age 0)."""
    cells = _cohort_mrr_cells(rows, from_cohort, horizon)
    return cells.select(
        month_label("cohort_month").alias("cohort"), F.col("age").cast("int").alias("month"),
        F.col("starting_mrr").cast("decimal(20,2)").alias("starting_mrr"),
        F.col("cohort_mrr").cast("decimal(20,2)").alias("current_mrr"),
        rounded_div(cents(F.col("cohort_mrr")) * 100, cents(F.col("starting_mrr")), 2, 10).alias("revenue_retention_pct"),
    )


NRR_BY_COHORT_SQL = f"""
WITH {q.MONTH_ROWS}, {COHORT_ROWS},
cells AS (SELECT cohort_month, age, sum(monthly_charges) AS cohort_mrr FROM cohort_rows
          WHERE cohort_month >= DATE '2021-01-01' AND age <= 12 GROUP BY 1, 2),
base AS (SELECT cohort_month, cohort_mrr AS starting_mrr FROM cells WHERE age = 0)
SELECT strftime(cells.cohort_month, '%Y-%m') AS cohort, CAST(age AS INTEGER) AS month,
       CAST(starting_mrr AS DECIMAL(20,2)) AS starting_mrr, CAST(cohort_mrr AS DECIMAL(20,2)) AS current_mrr,
       {q.round_div(f"100 * {q.cents('cohort_mrr')}", q.cents('starting_mrr'), 2, 10)} AS revenue_retention_pct
FROM cells JOIN base USING (cohort_month) ORDER BY 1, 2
"""


def customer_cohort(customers: DataFrame) -> DataFrame:
    """Customers with ``cohort_month`` (their latest extract month minus tenure);
    customers with a NULL or negative tenure are left out."""
    return (customers.filter(F.col("tenure") >= 0)
            .withColumn("cohort_month", F.add_months(F.trunc("extract_date", "month"), -F.col("tenure"))))


def cohort_summary(customers: DataFrame, from_cohort: str = FROM_COHORT) -> DataFrame:
    """Per start cohort: size, share still active, mean charges, mean total
    revenue and tenure, and the shares on a contract other than month-to-month
    and in the Premium tier."""
    c = customer_cohort(customers).filter(F.col("cohort_month") >= F.lit(from_cohort).cast("date"))
    annual = F.col("contract").isNotNull() & ~is_exactly("contract", "Month-to-month")
    return (c.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        count_where(is_exactly("churn", "No")).alias("active"),
        money_mean(mc()).alias("avg_starting_mrr"),
        money_mean(total_charges_amount()).alias("avg_total_revenue"),
        number_mean("tenure", 1).alias("avg_tenure_months"),
        count_where(annual).alias("annual"),
        count_where(addon_count() >= 5).alias("premium"),
    ).select(
        month_label("cohort_month").alias("cohort"), "cohort_size",
        pct(F.col("active"), F.col("cohort_size")).alias("current_retention_pct"),
        "avg_starting_mrr", "avg_total_revenue", "avg_tenure_months",
        pct(F.col("annual"), F.col("cohort_size")).alias("pct_annual_contract"),
        pct(F.col("premium"), F.col("cohort_size")).alias("pct_premium_tier"),
    ))


COHORT_SUMMARY_SQL = f"""
WITH {q.CUSTOMERS},
c AS (SELECT *, CAST(CAST(date_trunc('month', extract_date) AS DATE) - to_months(tenure) AS DATE) AS cohort_month,
             {q.TC_AMOUNT} AS tc, {q.ADDON_COUNT} AS addons
      FROM customers WHERE tenure >= 0)
SELECT strftime(cohort_month, '%Y-%m') AS cohort, count(*) AS cohort_size,
       {q.pct("count(*) FILTER (WHERE churn = 'No')", 'count(*)')} AS current_retention_pct,
       {q.mean('monthly_charges')} AS avg_starting_mrr, {q.mean('tc')} AS avg_total_revenue,
       {q.mean('tenure', 1, 10, money=False)} AS avg_tenure_months,
       {q.pct("count(*) FILTER (WHERE contract IS NOT NULL AND contract <> 'Month-to-month')", 'count(*)')} AS pct_annual_contract,
       {q.pct("count(*) FILTER (WHERE addons >= 5)", 'count(*)')} AS pct_premium_tier
FROM c WHERE cohort_month >= DATE '2021-01-01' GROUP BY cohort_month ORDER BY 1
"""


def cohort_cumulative_revenue(rows: DataFrame, from_cohort: str = FROM_COHORT) -> DataFrame:
    """Cumulative MRR per original cohort member by age: for each cohort with
    rows at age 0 and each age from 0 to its greatest age with rows, the MRR
    of all its rows up to that age over its size at age 0."""
    c = cohort_rows(rows, from_cohort)
    cells = c.groupBy("cohort_month", "age").agg(
        F.sum(mc()).alias("mrr"),
        F.count_distinct(F.when(F.col("age") == 0, F.col("customer_id"))).alias("at_zero"))
    cohorts = (cells.groupBy("cohort_month")
               .agg(F.max("age").alias("max_age"),
                    F.max(F.when(F.col("age") == 0, F.col("at_zero"))).alias("cohort_size"))
               .filter(F.col("cohort_size").isNotNull()))
    grid = cohorts.select("cohort_month", "cohort_size",
                          F.explode(F.sequence(F.lit(0), F.col("max_age"))).alias("age"))
    running = Window.partitionBy("cohort_month").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    curve = (grid.join(cells.select("cohort_month", "age", "mrr"), ["cohort_month", "age"], "left")
             .withColumn("cumulative_mrr", F.coalesce(F.sum("mrr").over(running), F.lit(0))))
    return curve.select(
        month_label("cohort_month").alias("cohort"), F.col("age").cast("int").alias("month"), "cohort_size",
        F.col("cumulative_mrr").cast("decimal(22,2)").alias("cumulative_mrr"),
        rounded_div(cents(F.col("cumulative_mrr")), F.col("cohort_size") * 100, 2, 14).alias("revenue_per_customer"),
    )


COHORT_CUMULATIVE_REVENUE_SQL = f"""
WITH {q.MONTH_ROWS}, {COHORT_ROWS},
kept AS (SELECT * FROM cohort_rows WHERE cohort_month >= DATE '2021-01-01'),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size, (SELECT max(age) FROM kept k2 WHERE k2.cohort_month = kept.cohort_month) AS max_age
          FROM kept WHERE age = 0 GROUP BY cohort_month),
ages AS (SELECT cohort_month, cohort_size, CAST(a AS INTEGER) AS age FROM sizes, range(0, max_age + 1) t(a))
SELECT strftime(ages.cohort_month, '%Y-%m') AS cohort, ages.age AS month, cohort_size,
       CAST(coalesce((SELECT sum(monthly_charges) FROM kept WHERE kept.cohort_month = ages.cohort_month AND kept.age <= ages.age), 0) AS DECIMAL(22,2)) AS cumulative_mrr,
       {q.round_div(q.cents("coalesce((SELECT sum(monthly_charges) FROM kept WHERE kept.cohort_month = ages.cohort_month AND kept.age <= ages.age), 0)"), 'cohort_size * 100', 2, 14)} AS revenue_per_customer
FROM ages ORDER BY 1, 2
"""
