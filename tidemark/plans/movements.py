"""What changed between two views of the same customers: their tier or price from
one month to the next, figures as reported at first and later, and the trend of the
warehouse snapshot beside that of the extract history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import count_where
from tidemark.functions.columns import addon_count, bundle_tier, is_exactly, month_index, month_label, month_start
from tidemark.functions.ratios import sum_if
from tidemark.operators.history import first_per_key
from tidemark.plans import sqlbits as q
from tidemark.plans import warehouse
from tidemark.plans.mrr import MRR_TREND_SQL, mrr_trend

ABSENT = "None"


def calendar_rows(raw: DataFrame) -> DataFrame:
    """One row per customer and calendar month: its latest extract, then the latest load."""
    return first_per_key(raw.withColumn("month_start", month_start()), ["customer_id", "month_start"],
                         [F.desc("extract_date"), F.desc("load_timestamp")])


CALENDAR_ROWS = f"""calendar_rows AS (
  SELECT *, CAST(date_trunc('month', extract_date) AS DATE) AS month_start, {q.TIER} AS tier FROM telco_customer_raw
  QUALIFY row_number() OVER (PARTITION BY customer_id, date_trunc('month', extract_date) ORDER BY extract_date DESC, load_timestamp DESC) = 1
)"""


def tier_migration(raw: DataFrame, window_start: str = warehouse.WINDOW_START, window_end: str = warehouse.WINDOW_END) -> DataFrame:
    """Per month after the window's first: customers and MRR by the tier they had
    in the month before and the one they have now. 'None' stands for customers
    without a row in that month, so arrivals and departures are flows too.

    A customer's months are compared in a window; the month after a customer's
    last one before a gap adds the departure."""
    by_month = Window.partitionBy("customer_id").orderBy("month_start")
    now = calendar_rows(raw).select("customer_id", "month_start", bundle_tier(addon_count()).alias("tier"), F.col("monthly_charges").alias("mrr"))
    row = F.struct("month_start", "tier", "mrr")
    placed = now.select("month_start", "tier", "mrr", F.lag(row).over(by_month).alias("last"), F.lead("month_start").over(by_month).alias("next_month"),
                        F.add_months("month_start", 1).alias("following"))
    before = F.when(F.col("last.month_start") == F.add_months("month_start", -1), F.col("last"))
    flow = lambda month, from_tier, to_tier, from_mrr, to_mrr: F.struct(
        month.alias("month_start"), from_tier.alias("from_tier"), to_tier.alias("to_tier"), from_mrr.alias("from_mrr"), to_mrr.alias("to_mrr"))
    absent, nothing, tier, mrr = F.lit(ABSENT), F.lit(None).cast("decimal(10,2)"), F.col("tier"), F.col("mrr")
    stays = flow(F.col("month_start"), F.coalesce(before["tier"], absent), tier, before["mrr"], mrr)
    leaves = F.when(~F.col("next_month").eqNullSafe(F.col("following")), flow(F.col("following"), tier, absent, mrr, nothing))
    flows = placed.select(F.explode(F.array_compact(F.array(stays, leaves))).alias("flow")).select("flow.*")
    listed = flows.where((F.col("month_start") > F.lit(window_start).cast("date")) & (F.col("month_start") <= F.lit(window_end).cast("date")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(22,2)").alias(name)
    return listed.groupBy("month_start", "from_tier", "to_tier").agg(F.count("*").alias("customers"), total("from_mrr"), total("to_mrr"))


TIER_MIGRATION_SQL = f"""
WITH {CALENDAR_ROWS},
before AS (SELECT customer_id, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start, tier, monthly_charges FROM calendar_rows)
SELECT month_start, coalesce(b.tier, 'None') AS from_tier, coalesce(n.tier, 'None') AS to_tier, count(*) AS customers,
       CAST(coalesce(sum(b.monthly_charges), 0) AS DECIMAL(22,2)) AS from_mrr, CAST(coalesce(sum(n.monthly_charges), 0) AS DECIMAL(22,2)) AS to_mrr
FROM before b FULL JOIN calendar_rows n USING (customer_id, month_start)
WHERE month_start BETWEEN DATE '2021-02-01' AND DATE '2024-01-01' GROUP BY ALL
"""

OUTCOME_MONTHS = 3


def price_change_churn(raw: DataFrame) -> DataFrame:
    """Per month and kind of price change against the month before ('rise', 'fall'
    or 'same'): customers that stayed, how many of them churned in the next three
    calendar months, and their MRR. Months whose outcome is not known yet are left out."""
    last = raw.agg(F.max("extract_date").alias("day")).first()["day"]
    by_month = Window.partitionBy("customer_id").orderBy("number")
    churned = is_exactly("churn", "Yes")
    rows = calendar_rows(raw).select("customer_id", "month_start", month_index("month_start").alias("number"), F.col("monthly_charges").alias("charge"), churned.alias("churned"))
    near = rows.select("month_start", "charge", "churned", F.max("charge").over(by_month.rangeBetween(-1, -1)).alias("old_charge"),
                       F.coalesce(F.max("churned").over(by_month.rangeBetween(1, OUTCOME_MONTHS)), F.lit(False)).alias("leaves"))
    change = F.col("charge") - F.col("old_charge")
    known = near.where(~F.col("churned") & change.isNotNull() & (F.col("month_start") <= F.add_months(F.trunc(F.lit(last).cast("date"), "month"), -OUTCOME_MONTHS)))
    kind = F.when(change > 0, "rise").when(change < 0, "fall").otherwise("same")
    groups = known.groupBy("month_start", kind.alias("change")).agg(
        F.count("*").alias("customers"), F.sum(change).cast("decimal(22,2)").alias("mrr_change"), count_where(F.col("leaves")).alias("churned_3m"),
        sum_if(F.col("leaves"), F.col("charge")).cast("decimal(22,2)").alias("churned_mrr"))
    return groups.select("month_start", "change", "customers", "mrr_change", "churned_3m", (F.col("churned_3m") / F.col("customers")).alias("churn_rate_3m"), "churned_mrr")


PRICE_CHANGE_CHURN_SQL = f"""
WITH {CALENDAR_ROWS},
c AS (SELECT n.month_start, n.monthly_charges AS charge, n.monthly_charges - b.monthly_charges AS diff,
             EXISTS (SELECT 1 FROM calendar_rows l WHERE l.customer_id = n.customer_id AND l.churn = 'Yes' AND l.month_start > n.month_start
                     AND l.month_start <= n.month_start + INTERVAL 3 MONTH) AS leaves
      FROM calendar_rows n JOIN calendar_rows b ON b.customer_id = n.customer_id AND n.month_start = b.month_start + INTERVAL 1 MONTH
      WHERE n.churn IS DISTINCT FROM 'Yes' AND n.month_start <= (SELECT max(month_start) FROM calendar_rows) - INTERVAL 3 MONTH)
SELECT month_start, CASE WHEN diff > 0 THEN 'rise' WHEN diff < 0 THEN 'fall' ELSE 'same' END AS change, count(*) AS customers,
       CAST(sum(diff) AS DECIMAL(22,2)) AS mrr_change, count(*) FILTER (WHERE leaves) AS churned_3m,
       count(*) FILTER (WHERE leaves) / count(*) AS churn_rate_3m, CAST(coalesce(sum(charge) FILTER (WHERE leaves), 0) AS DECIMAL(22,2)) AS churned_mrr
FROM c WHERE diff IS NOT NULL GROUP BY ALL
"""


def kpi_restatements(raw: DataFrame) -> DataFrame:
    """Per extract and month in which rows of it were loaded: customers, MRR and
    churned customers as known at the end of that month, and what the month's loads
    added or corrected.

    Each customer's version is compared with the one before, so a load month is
    described by its differences, and the totals are running sums of these."""
    version = first_per_key(raw.withColumn("load_month", F.trunc("load_timestamp", "month")), ["extract_date", "customer_id", "load_month"], [F.desc("load_timestamp")])
    figures = F.struct(F.col("monthly_charges").alias("charge"), F.coalesce("monthly_charges", F.lit(0)).alias("mrr"), "churn", is_exactly("churn", "Yes").cast("int").alias("churned"))
    versions = version.select("extract_date", "load_month", figures.alias("new"), F.lag(figures).over(
        Window.partitionBy("extract_date", "customer_id").orderBy("load_month")).alias("old"))
    first = F.col("old").isNull()
    corrected = ~first & ~(F.col("new.charge").eqNullSafe(F.col("old.charge")) & F.col("new.churn").eqNullSafe(F.col("old.churn")))
    loads = versions.groupBy("extract_date", "load_month").agg(
        count_where(first).alias("added_customers"), count_where(corrected).alias("corrected_customers"),
        F.sum(F.col("new.mrr") - F.coalesce("old.mrr", F.lit(0))).alias("mrr_change"), F.sum(F.col("new.churned") - F.coalesce("old.churned", F.lit(0))).alias("churned"))
    so_far = Window.partitionBy("extract_date").orderBy("load_month")
    total = lambda name: F.sum(name).over(so_far)
    return loads.select("extract_date", "load_month", total("added_customers").alias("customers"), total("mrr_change").cast("decimal(22,2)").alias("total_mrr"),
                        total("churned").alias("churned_customers"), "added_customers", "corrected_customers", F.col("mrr_change").cast("decimal(22,2)").alias("mrr_change"))


KPI_RESTATEMENTS_SQL = """
WITH r AS (SELECT DISTINCT extract_date, customer_id, load_timestamp, monthly_charges, churn, CAST(date_trunc('month', load_timestamp) AS DATE) AS load_month FROM telco_customer_raw),
m AS (SELECT extract_date, load_month, lag(load_month) OVER (PARTITION BY extract_date ORDER BY load_month) AS last_month FROM (SELECT DISTINCT extract_date, load_month FROM r)),
known AS (SELECT m.extract_date, m.load_month, m.last_month, r.customer_id, r.monthly_charges, r.churn FROM m JOIN r ON r.extract_date = m.extract_date AND r.load_month <= m.load_month
          QUALIFY row_number() OVER (PARTITION BY m.extract_date, m.load_month, r.customer_id ORDER BY r.load_timestamp DESC) = 1),
s AS (SELECT k.extract_date, k.load_month, count(*) AS customers, coalesce(sum(k.monthly_charges), 0) AS total_mrr, count(*) FILTER (WHERE k.churn = 'Yes') AS churned_customers,
             count(*) FILTER (WHERE o.customer_id IS NULL) AS added_customers,
             count(*) FILTER (WHERE o.customer_id IS NOT NULL AND (k.monthly_charges IS DISTINCT FROM o.monthly_charges OR k.churn IS DISTINCT FROM o.churn)) AS corrected_customers
      FROM known k LEFT JOIN known o ON o.extract_date = k.extract_date AND o.load_month = k.last_month AND o.customer_id = k.customer_id GROUP BY ALL)
SELECT extract_date, load_month, customers, CAST(total_mrr AS DECIMAL(22,2)) AS total_mrr, churned_customers, added_customers, corrected_customers,
       CAST(total_mrr - coalesce(lag(total_mrr) OVER (PARTITION BY extract_date ORDER BY load_month), 0) AS DECIMAL(22,2)) AS mrr_change FROM s
"""


def snapshot_mrr_trend(snapshot: DataFrame, rows: DataFrame) -> DataFrame:
    """The MRR trend of the warehouse's monthly ``snapshot``, which assumes today's
    price for every past month, with each month's MRR in the extract history and
    the gap between the two."""
    as_rows = snapshot.select("customer_id", "monthly_charges", month_label("snapshot_date").alias("month"),
                              F.when(F.col("is_new_customer"), 0).alias("tenure"), F.when(F.col("is_churn_month"), "Yes").alias("churn"))
    history = mrr_trend(rows).select("month", F.col("total_mrr").alias("history_mrr"))
    return mrr_trend(as_rows).join(history, "month", "left").withColumn("history_gap", (F.col("total_mrr") - F.col("history_mrr")).cast("decimal(20,2)"))


SNAPSHOT_MRR_TREND_SQL = f"""
WITH h AS ({MRR_TREND_SQL}),
s AS ({MRR_TREND_SQL.replace(q.MONTH_ROWS, f'''month_rows AS (
  SELECT customer_id, monthly_charges, strftime(snapshot_date, '%Y-%m') AS month, CASE WHEN is_new_customer THEN 0 END AS tenure,
         CASE WHEN is_churn_month THEN 'Yes' END AS churn FROM ({warehouse.MONTHLY_SNAPSHOT_WITHOUT_KEYS_SQL}))''')})
SELECT s.*, h.total_mrr AS history_mrr, CAST(s.total_mrr - h.total_mrr AS DECIMAL(20,2)) AS history_gap FROM s LEFT JOIN h USING (month)
"""
