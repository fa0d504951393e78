"""Recurring revenue reports over the extract history.

Inputs are month rows (:func:`tidemark.operators.history.month_rows`): one row
per customer and extract, the latest load. ``mrr`` is ``monthly_charges``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import money_mean, money_pct
from tidemark.functions.columns import addon_count, bundle_tier, is_exactly, month_index, month_label
from tidemark.functions.ratios import sum_if
from tidemark.plans import sqlbits as q


def mc():
    return F.col("monthly_charges")


def is_new():
    """Row of a new customer: tenure exactly 0 (NULL is not new)."""
    return F.coalesce(F.col("tenure") == 0, F.lit(False))


def is_churn():
    return is_exactly("churn", "Yes")


def with_tier(df: DataFrame) -> DataFrame:
    return df.withColumn("service_bundle_tier", bundle_tier(addon_count()))


def mrr_trend(rows: DataFrame) -> DataFrame:
    """Per month: active customers, total MRR, MRR of new customers (tenure 0)
    and of churn rows, and the change against the previous listed month. The
    change columns are NULL in the first month; growth is NULL after a zero
    month."""
    monthly = rows.groupBy("month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum(mc()).alias("total_mrr"),
        sum_if(is_new(), mc()).alias("new_mrr"),
        sum_if(is_churn(), mc()).alias("churned_mrr"),
    )
    w = Window.orderBy("month")
    monthly = (monthly.withColumn("prev_total", F.lag("total_mrr").over(w))
               .withColumn("prev_customers", F.lag("active_customers").over(w)))
    prev_total = F.col("prev_total")
    change = F.col("total_mrr") - prev_total
    return monthly.select(
        "month",
        "active_customers",
        F.col("total_mrr").cast("decimal(20,2)").alias("total_mrr"),
        F.col("new_mrr").cast("decimal(20,2)").alias("new_mrr"),
        F.col("churned_mrr").cast("decimal(20,2)").alias("churned_mrr"),
        change.cast("decimal(20,2)").alias("mrr_change"),
        money_pct(change, prev_total, 2, 20).alias("mrr_growth_pct"),
        (F.col("active_customers") - F.col("prev_customers")).alias("net_customer_change"),
    )


MRR_TREND_SQL = f"""
WITH {q.MONTH_ROWS},
monthly AS (
  SELECT month, count(DISTINCT customer_id) AS active_customers, sum(monthly_charges) AS total_mrr,
         coalesce(sum(CASE WHEN tenure = 0 THEN monthly_charges END), 0) AS new_mrr,
         coalesce(sum(CASE WHEN churn = 'Yes' THEN monthly_charges END), 0) AS churned_mrr
  FROM month_rows GROUP BY month),
lagged AS (
  SELECT *, lag(total_mrr) OVER (ORDER BY month) AS prev_total,
         lag(active_customers) OVER (ORDER BY month) AS prev_customers FROM monthly)
SELECT month, active_customers, CAST(total_mrr AS DECIMAL(20,2)) AS total_mrr,
       CAST(new_mrr AS DECIMAL(20,2)) AS new_mrr, CAST(churned_mrr AS DECIMAL(20,2)) AS churned_mrr,
       CAST(total_mrr - prev_total AS DECIMAL(20,2)) AS mrr_change,
       {q.round_div(f"100 * {q.cents('total_mrr - prev_total')}", q.cents('prev_total'), 2, 20)} AS mrr_growth_pct,
       active_customers - prev_customers AS net_customer_change
FROM lagged ORDER BY month
"""


def mrr_waterfall(rows: DataFrame) -> DataFrame:
    """Per month: ending MRR and its movements against each customer's previous
    row (the greatest earlier month, across gaps). Expansion counts rises on
    non-new rows, contraction counts falls on rows that are not churn rows.
    net_new_mrr = new - churned, so the waterfall need not reconcile."""
    w = Window.partitionBy("customer_id").orderBy("extract_date")
    prev = F.lag(mc()).over(w)
    has_prev = F.lag("extract_date").over(w).isNotNull()
    moved = rows.select(
        "month", mc().alias("mrr"), is_new().alias("is_new"), is_churn().alias("is_churn"),
        F.when(has_prev & ~is_new(), F.greatest(mc() - prev, F.lit(0))).alias("rise"),
        F.when(has_prev & ~is_churn(), F.greatest(prev - mc(), F.lit(0))).alias("fall"),
    )
    monthly = moved.groupBy("month").agg(
        F.sum("mrr").alias("ending_mrr"),
        sum_if(F.col("is_new"), F.col("mrr")).alias("new_mrr"),
        F.coalesce(F.sum("rise"), F.lit(0)).alias("expansion_mrr"),
        F.coalesce(F.sum("fall"), F.lit(0)).alias("contraction_mrr"),
        sum_if(F.col("is_churn"), F.col("mrr")).alias("churned_mrr"),
    )
    money = ["ending_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
    return monthly.select(
        "month", *[F.col(c).cast("decimal(20,2)").alias(c) for c in money],
        (F.col("new_mrr") - F.col("churned_mrr")).cast("decimal(20,2)").alias("net_new_mrr"),
    )


MRR_WATERFALL_SQL = f"""
WITH {q.MONTH_ROWS},
moved AS (
  SELECT month, monthly_charges AS mrr, coalesce(tenure = 0, false) AS is_new, coalesce(churn = 'Yes', false) AS is_churn,
         lag(monthly_charges) OVER w AS prev, lag(extract_date) OVER w IS NOT NULL AS has_prev
  FROM month_rows WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
monthly AS (
  SELECT month, sum(mrr) AS ending_mrr,
         coalesce(sum(CASE WHEN is_new THEN mrr END), 0) AS new_mrr,
         coalesce(sum(CASE WHEN has_prev AND NOT is_new THEN greatest(mrr - prev, 0) END), 0) AS expansion_mrr,
         coalesce(sum(CASE WHEN has_prev AND NOT is_churn THEN greatest(prev - mrr, 0) END), 0) AS contraction_mrr,
         coalesce(sum(CASE WHEN is_churn THEN mrr END), 0) AS churned_mrr
  FROM moved GROUP BY month)
SELECT month, CAST(ending_mrr AS DECIMAL(20,2)) AS ending_mrr, CAST(new_mrr AS DECIMAL(20,2)) AS new_mrr,
       CAST(expansion_mrr AS DECIMAL(20,2)) AS expansion_mrr, CAST(contraction_mrr AS DECIMAL(20,2)) AS contraction_mrr,
       CAST(churned_mrr AS DECIMAL(20,2)) AS churned_mrr, CAST(new_mrr - churned_mrr AS DECIMAL(20,2)) AS net_new_mrr
FROM monthly ORDER BY month
"""


def mrr_by_contract(rows: DataFrame) -> DataFrame:
    """Per month and contract text (unchanged, NULL its own group): customers,
    MRR and mean MRR per row."""
    return (rows.groupBy(F.col("month_start").alias("snapshot_date"), F.col("contract").alias("contract_type"))
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.sum(mc()).cast("decimal(20,2)").alias("total_mrr"),
                 money_mean(mc()).alias("avg_mrr_per_customer"))
            .select("snapshot_date", month_label("snapshot_date").alias("month"), "contract_type",
                    "customers", "total_mrr", "avg_mrr_per_customer"))


MRR_BY_CONTRACT_SQL = f"""
WITH {q.MONTH_ROWS}
SELECT month_start AS snapshot_date, strftime(month_start, '%Y-%m') AS month, contract AS contract_type,
       count(DISTINCT customer_id) AS customers, CAST(sum(monthly_charges) AS DECIMAL(20,2)) AS total_mrr,
       {q.mean('monthly_charges')} AS avg_mrr_per_customer
FROM month_rows GROUP BY month_start, contract ORDER BY 1, 3
"""


def mrr_by_tier(rows: DataFrame) -> DataFrame:
    """Per month and bundle tier: customers, MRR, mean MRR and the tier's share
    of the month's MRR."""
    cells = (with_tier(rows)
             .groupBy(F.col("month_start").alias("snapshot_date"), "service_bundle_tier")
             .agg(F.count_distinct("customer_id").alias("customers"),
                  F.sum(mc()).alias("total_mrr"),
                  money_mean(mc()).alias("avg_mrr_per_customer")))
    cells = cells.withColumn("month_total", F.sum("total_mrr").over(Window.partitionBy("snapshot_date")))
    month_total = F.col("month_total")
    return cells.select(
        "snapshot_date", month_label("snapshot_date").alias("month"), "service_bundle_tier", "customers",
        F.col("total_mrr").cast("decimal(20,2)").alias("total_mrr"), "avg_mrr_per_customer",
        money_pct(F.col("total_mrr"), month_total, 2, 10).alias("mrr_mix_pct"),
    )


MRR_BY_TIER_SQL = f"""
WITH {q.MONTH_ROWS},
cells AS (
  SELECT month_start AS snapshot_date, {q.TIER} AS service_bundle_tier, count(DISTINCT customer_id) AS customers,
         sum(monthly_charges) AS total_mrr, {q.mean('monthly_charges')} AS avg_mrr_per_customer
  FROM month_rows GROUP BY 1, 2),
shares AS (SELECT *, sum(total_mrr) OVER (PARTITION BY snapshot_date) AS month_total FROM cells)
SELECT snapshot_date, strftime(snapshot_date, '%Y-%m') AS month, service_bundle_tier, customers,
       CAST(total_mrr AS DECIMAL(20,2)) AS total_mrr, avg_mrr_per_customer,
       {q.round_div(f"100 * {q.cents('total_mrr')}", q.cents('month_total'), 2, 10)} AS mrr_mix_pct
FROM shares ORDER BY 1, 3
"""


def arr_trend(rows: DataFrame) -> DataFrame:
    """Per month: MRR of rows that are not churn rows, ARR = 12 x MRR, and the
    change against the same month a year earlier (NULL when that month has no
    rows)."""
    monthly = (rows.groupBy("month_start")
               .agg(sum_if(~is_churn(), mc()).alias("total_mrr"))
               .withColumn("arr", F.col("total_mrr") * 12))
    year_ago = Window.orderBy(month_index("month_start")).rangeBetween(-12, -12)
    monthly = monthly.withColumn("prev_arr", F.max("arr").over(year_ago))
    prev_arr = F.col("prev_arr")
    change = F.col("arr") - prev_arr
    return monthly.select(
        month_label("month_start").alias("month"),
        F.col("total_mrr").cast("decimal(20,2)").alias("total_mrr"),
        F.col("arr").cast("decimal(22,2)").alias("arr"),
        change.cast("decimal(22,2)").alias("arr_yoy_change"),
        money_pct(change, prev_arr, 2, 10).alias("arr_yoy_growth_pct"),
    )


ARR_TREND_SQL = f"""
WITH {q.MONTH_ROWS},
monthly AS (
  SELECT month_start, coalesce(sum(CASE WHEN NOT coalesce(churn = 'Yes', false) THEN monthly_charges END), 0) AS total_mrr
  FROM month_rows GROUP BY month_start),
yoy AS (
  SELECT m.month_start, m.total_mrr, 12 * m.total_mrr AS arr, 12 * p.total_mrr AS prev_arr
  FROM monthly m LEFT JOIN monthly p ON p.month_start = m.month_start - INTERVAL 12 MONTH)
SELECT strftime(month_start, '%Y-%m') AS month, CAST(total_mrr AS DECIMAL(20,2)) AS total_mrr,
       CAST(arr AS DECIMAL(22,2)) AS arr, CAST(arr - prev_arr AS DECIMAL(22,2)) AS arr_yoy_change,
       {q.round_div(f"100 * {q.cents('arr - prev_arr')}", q.cents('prev_arr'), 2, 10)} AS arr_yoy_growth_pct
FROM yoy ORDER BY 1
"""


def mrr_bridge_reconciled(rows: DataFrame, window_start: str = "2021-01-01",
                          window_end: str = "2024-01-01") -> DataFrame:
    """A bridge that reconciles: for each month m from the second window month
    to the last, every customer's MRR in the previous calendar month (p) is
    compared with its MRR in m (c). A customer's MRR in a month is its charge
    on rows that are not churn rows (NULL as 0), else 0.

    Each month row feeds two comparisons, as c of its own month and as p of
    the next, so one grouped aggregate per customer and month pairs them, with
    no self-join.
    """
    value = F.when(~is_churn(), F.coalesce(mc(), F.lit(0))).otherwise(F.lit(0)).cast("decimal(20,2)")
    zero = F.lit(0).cast("decimal(20,2)")
    sides = rows.select(
        "customer_id",
        F.explode(F.array(
            F.struct(F.col("month_start").alias("m"), value.alias("c"), zero.alias("p")),
            F.struct(F.add_months("month_start", 1).alias("m"), zero.alias("c"), value.alias("p")),
        )).alias("side"),
    ).select("customer_id", "side.*")
    first = F.add_months(F.lit(window_start).cast("date"), 1)
    last = F.lit(window_end).cast("date")
    pairs = (sides.filter((F.col("m") >= first) & (F.col("m") <= last))
             .groupBy("customer_id", "m").agg(F.sum("c").alias("c"), F.sum("p").alias("p")))
    c, p = F.col("c"), F.col("p")
    monthly = pairs.groupBy("m").agg(
        F.sum(p).alias("beginning_mrr"),
        sum_if((p == 0) & (c > 0), c).alias("new_mrr"),
        sum_if((c > p) & (p > 0), c - p).alias("expansion_mrr"),
        sum_if((p > c) & (c > 0), p - c).alias("contraction_mrr"),
        sum_if((p > 0) & (c == 0), p).alias("churned_mrr"),
        F.sum(c).alias("ending_mrr"),
    )
    spine = (rows.sparkSession.range(1)
             .select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("m")))
    cols = ["beginning_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "ending_mrr"]
    return (spine.join(monthly, "m", "left")
            .select(month_label("m").alias("month"),
                    *[F.coalesce(F.col(x), F.lit(0)).cast("decimal(20,2)").alias(x) for x in cols]))


MRR_BRIDGE_RECONCILED_SQL = f"""
WITH {q.MONTH_ROWS},
vals AS (
  SELECT customer_id, month_start,
         sum(CASE WHEN coalesce(churn = 'Yes', false) THEN 0 ELSE coalesce(monthly_charges, 0) END) AS v
  FROM month_rows GROUP BY 1, 2),
pairs AS (
  SELECT coalesce(cur.month_start, CAST(prv.month_start + INTERVAL 1 MONTH AS DATE)) AS m,
         coalesce(cur.v, 0) AS c, coalesce(prv.v, 0) AS p
  FROM vals cur FULL OUTER JOIN vals prv
    ON cur.customer_id = prv.customer_id AND cur.month_start = CAST(prv.month_start + INTERVAL 1 MONTH AS DATE)),
grid AS (SELECT * FROM pairs WHERE m BETWEEN DATE '2021-02-01' AND DATE '2024-01-01')
SELECT strftime(m, '%Y-%m') AS month,
       CAST(sum(p) AS DECIMAL(20,2)) AS beginning_mrr,
       CAST(sum(CASE WHEN p = 0 AND c > 0 THEN c ELSE 0 END) AS DECIMAL(20,2)) AS new_mrr,
       CAST(sum(CASE WHEN c > p AND p > 0 THEN c - p ELSE 0 END) AS DECIMAL(20,2)) AS expansion_mrr,
       CAST(sum(CASE WHEN p > c AND c > 0 THEN p - c ELSE 0 END) AS DECIMAL(20,2)) AS contraction_mrr,
       CAST(sum(CASE WHEN p > 0 AND c = 0 THEN p ELSE 0 END) AS DECIMAL(20,2)) AS churned_mrr,
       CAST(sum(c) AS DECIMAL(20,2)) AS ending_mrr
FROM grid GROUP BY m ORDER BY 1
"""


def segment_mrr_cube(rows: DataFrame) -> DataFrame:
    """Per month: MRR and distinct customers for every contract x tier cell, for
    each contract and each tier rolled up, and the month's total.
    grouping_level 0 keeps both, 1 rolls up the tier, 2 the contract, 3 both;
    it tells a rolled-up NULL from a NULL contract text.

    A customer counts for each level in one of its month's rows, the first in
    a group of that level. The rows are so summed up once, and only the sums of
    the cells are rolled up."""
    cell = ("contract_type", "service_bundle_tier")
    levels = (cell, cell[:1], cell[1:], ())  # the columns that each grouping level keeps
    cells = with_tier(rows).select("month_start", F.col("contract").alias("contract_type"), "service_bundle_tier", "customer_id", mc())

    def counts_for(kept):
        group = Window.partitionBy("month_start", "customer_id", *kept)
        return F.row_number().over(group.orderBy(*[c for c in cell if c not in kept], "monthly_charges")) == 1

    marked = cells.repartition("month_start", "customer_id").select("*", *[counts_for(kept).alias(f"counts_{i}") for i, kept in enumerate(levels)])
    sums = marked.groupBy("month_start", *cell).agg(
        F.sum("monthly_charges").alias("mrr"), *[F.count_if(f"counts_{i}").alias(f"customers_{i}") for i in range(len(levels))])
    cube = sums.groupingSets([["month_start", *kept] for kept in levels], "month_start", *cell).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("mrr").cast("decimal(20,2)").alias("total_mrr"),
        *[F.sum(f"customers_{i}").alias(f"customers_{i}") for i in range(len(levels))])
    customers = F.array(*[f"customers_{i}" for i in range(len(levels))])[F.col("grouping_level")]
    return cube.select(month_label("month_start").alias("month"), "grouping_level", *cell, customers.alias("customers"), "total_mrr")


SEGMENT_MRR_CUBE_SQL = f"""
WITH {q.MONTH_ROWS},
cells AS (SELECT month_start, contract AS contract_type, {q.TIER} AS service_bundle_tier, customer_id, monthly_charges FROM month_rows)
SELECT strftime(month_start, '%Y-%m') AS month,
       CAST(grouping(contract_type, service_bundle_tier) AS INTEGER) AS grouping_level,
       contract_type, service_bundle_tier, count(DISTINCT customer_id) AS customers,
       CAST(sum(monthly_charges) AS DECIMAL(20,2)) AS total_mrr
FROM cells
GROUP BY GROUPING SETS ((month_start, contract_type, service_bundle_tier), (month_start, contract_type),
                        (month_start, service_bundle_tier), (month_start))
ORDER BY 1, 2, 3, 4
"""
