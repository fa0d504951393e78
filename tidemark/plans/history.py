"""Operators over the extract history: the monthly snapshot, price changes,
add-on adoption, attribute versions and the current customer state."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import pct
from tidemark.functions.columns import ADDON_COLUMNS, addon_count, bundle_tier, is_exactly
from tidemark.operators.history import first_per_key
from tidemark.plans import sqlbits as q

SNAPSHOT_COLUMNS = ("customer_id", "snapshot_date", "monthly_charges", "cohort_month", "cohort_age_months",
                    "is_new_customer", "is_churn_month", "is_active", "contract_type", "service_bundle_tier")


def snapshot_from_history(rows: DataFrame) -> DataFrame:
    """One snapshot row per month row: real churn months, price changes and
    gaps come from the extracts themselves. cohort_month is the snapshot
    month minus tenure and the age is the tenure (both NULL for a NULL or
    negative tenure)."""
    tenure = F.col("tenure")
    return rows.select(
        "customer_id",
        F.col("month_start").alias("snapshot_date"),
        "monthly_charges",
        F.when(tenure >= 0, F.add_months("month_start", -tenure)).alias("cohort_month"),
        F.when(tenure >= 0, tenure).alias("cohort_age_months"),
        F.coalesce(tenure == 0, F.lit(False)).alias("is_new_customer"),
        is_exactly("churn", "Yes").alias("is_churn_month"),
        F.lit(True).alias("is_active"),
        F.col("contract").alias("contract_type"),
        bundle_tier(addon_count()).alias("service_bundle_tier"),
    )


SNAPSHOT_FROM_EXTRACT_HISTORY_SQL = f"""
WITH {q.MONTH_ROWS}
SELECT customer_id, month_start AS snapshot_date, monthly_charges,
       CASE WHEN tenure >= 0 THEN CAST(month_start - to_months(tenure) AS DATE) END AS cohort_month,
       CASE WHEN tenure >= 0 THEN tenure END AS cohort_age_months,
       coalesce(tenure = 0, false) AS is_new_customer, coalesce(churn = 'Yes', false) AS is_churn_month,
       true AS is_active, contract AS contract_type, {q.TIER} AS service_bundle_tier
FROM month_rows
"""


def month_slice(raw: DataFrame, month: str) -> DataFrame:
    """The staged rows whose extract_date lies in ``month`` ('yyyy-MM')."""
    first = F.lit(f"{month}-01").cast("date")
    return raw.filter((F.col("extract_date") >= first) & (F.col("extract_date") < F.add_months(first, 1)))


REFRESH_SNAPSHOT_MONTH_SQL = SNAPSHOT_FROM_EXTRACT_HISTORY_SQL.replace(
    "FROM month_rows\n", "FROM month_rows WHERE month = '2024-01'\n")


def price_change_log(rows: DataFrame) -> DataFrame:
    """Every change of a customer's monthly charge against its previous
    extract (across gaps), both charges known, marked rise or fall."""
    w = Window.partitionBy("customer_id").orderBy("extract_date")
    prev = F.lag("monthly_charges").over(w)
    changed = rows.select("customer_id", F.col("month_start").alias("change_month"),
                          prev.alias("old_charge"), F.col("monthly_charges").alias("new_charge"))
    changed = changed.filter(F.col("old_charge").isNotNull() & F.col("new_charge").isNotNull()
                             & (F.col("old_charge") != F.col("new_charge")))
    change = F.col("new_charge") - F.col("old_charge")
    return changed.select("customer_id", "change_month", "old_charge", "new_charge",
                          change.cast("decimal(11,2)").alias("change"),
                          F.when(change > 0, "rise").otherwise("fall").alias("direction"))


PRICE_CHANGE_LOG_SQL = f"""
WITH {q.MONTH_ROWS},
l AS (SELECT customer_id, month_start AS change_month,
             lag(monthly_charges) OVER (PARTITION BY customer_id ORDER BY extract_date) AS old_charge,
             monthly_charges AS new_charge FROM month_rows)
SELECT customer_id, change_month, old_charge, new_charge, CAST(new_charge - old_charge AS DECIMAL(11,2)) AS change,
       CASE WHEN new_charge > old_charge THEN 'rise' ELSE 'fall' END AS direction
FROM l WHERE old_charge IS NOT NULL AND new_charge IS NOT NULL AND old_charge <> new_charge
"""


def addon_adoption_trend(rows: DataFrame) -> DataFrame:
    """Per month and add-on: internet subscribers (internet exactly 'DSL' or
    'Fiber optic'), those with the add-on exactly 'Yes', and the share.

    Rows are reduced to one per customer and month first, so the distinct
    counts become plain counts and the six add-ons are unpivoted only after
    aggregation."""
    internet = rows.filter(F.col("internet_service").isin("DSL", "Fiber optic"))
    per_customer = internet.groupBy("month_start", "customer_id").agg(
        *[F.max(is_exactly(a, "Yes")).alias(a) for a in ADDON_COLUMNS])
    monthly = per_customer.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("subscribers"),
        *[F.count(F.when(F.col(a), F.lit(1))).alias(a) for a in ADDON_COLUMNS])
    long = monthly.unpivot(["month_start", "subscribers"], list(ADDON_COLUMNS), "addon", "adopters")
    return long.select("month_start", "addon", "subscribers", "adopters",
                       pct(F.col("adopters"), F.col("subscribers")).alias("adoption_pct")) \


ADDON_ADOPTION_TREND_SQL = f"WITH {q.MONTH_ROWS},\ni AS (SELECT * FROM month_rows WHERE internet_service IN ('DSL', 'Fiber optic'))\n" + \
    "\nUNION ALL\n".join(
        f"SELECT month_start, '{a}' AS addon, count(DISTINCT customer_id) AS subscribers, "
        f"count(DISTINCT CASE WHEN {a} = 'Yes' THEN customer_id END) AS adopters, "
        f"{q.pct(f'count(DISTINCT CASE WHEN {a} = ' + chr(39) + 'Yes' + chr(39) + ' THEN customer_id END)', 'count(DISTINCT customer_id)')} AS adoption_pct "
        f"FROM i GROUP BY month_start" for a in ADDON_COLUMNS)

TRACKED = ("contract", "internet_service", "payment_method", "monthly_charges", "service_bundle_tier")


VERSION_COLUMNS = ("customer_id", "valid_from", "valid_to", "is_current", *TRACKED)


def _observations(rows: DataFrame) -> DataFrame:
    return rows.select("customer_id", "extract_date", "load_timestamp", "contract", "internet_service", "payment_method",
                       "monthly_charges", bundle_tier(addon_count()).alias("service_bundle_tier"))


def attribute_versions(observations: DataFrame) -> DataFrame:
    """Versions from one observation of the tracked attributes per customer and
    extract: a version starts at the first extract and wherever a tracked value
    differs from the previous extract (NULL equal to NULL) and lasts until the
    next version starts. ``seen`` keeps the extracts behind each version."""
    w = Window.partitionBy("customer_id").orderBy("extract_date")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = F.when(F.lag("extract_date").over(w).isNotNull() & same, 0).otherwise(1)
    numbered = observations.withColumn("_starts", starts).withColumn("_version", F.sum("_starts").over(w))
    versions = numbered.groupBy("customer_id", "_version", *TRACKED).agg(
        F.min("extract_date").alias("valid_from"), F.collect_list(F.struct("extract_date", "load_timestamp")).alias("seen"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return versions.select("*", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current")).select(*VERSION_COLUMNS, "seen")


def customer_attribute_history(rows: DataFrame) -> DataFrame:
    """All attribute versions of month rows, without the extracts behind them."""
    return attribute_versions(_observations(rows)).select(*VERSION_COLUMNS)


def merge_attribute_versions(stored: DataFrame | None, rows: DataFrame, replaced: Sequence[dt.date] = ()) -> DataFrame:
    """Bring stored attribute versions up to date with newly loaded extract rows.

    The open version is closed when a later extract brings a change; a late or
    corrected extract splits, joins or moves the versions around it. Only the
    customers concerned are touched, and merging extracts in any order gives
    what all of them at once would give. The latest load of an extract wins;
    extracts listed in ``replaced`` are taken from ``rows`` alone."""
    new = _observations(rows)
    if stored is None:
        return attribute_versions(first_per_key(new, ["customer_id", "extract_date"], [F.desc("load_timestamp")]))
    is_replaced = lambda day: day.isin(list(replaced)) if replaced else F.lit(False)
    held = stored.where(F.exists("seen", lambda x: is_replaced(x["extract_date"]))).select("customer_id")
    touched = new.select("customer_id").unionByName(held).distinct()
    old = stored.join(touched, "customer_id", "left_semi").select("customer_id", F.inline("seen"), *TRACKED).where(~is_replaced(F.col("extract_date")))
    observations = first_per_key(old.unionByName(new), ["customer_id", "extract_date"], [F.desc("load_timestamp")])
    return stored.join(touched, "customer_id", "left_anti").unionByName(attribute_versions(observations))


CUSTOMER_ATTRIBUTE_HISTORY_SQL = f"""
WITH {q.MONTH_ROWS},
t AS (SELECT customer_id, extract_date, contract, internet_service, payment_method, monthly_charges,
             {q.TIER} AS service_bundle_tier FROM month_rows),
l AS (SELECT *, lag(extract_date) OVER w AS prev_date,
             lag(contract) OVER w AS p1, lag(internet_service) OVER w AS p2, lag(payment_method) OVER w AS p3,
             lag(monthly_charges) OVER w AS p4, lag(service_bundle_tier) OVER w AS p5
      FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
s AS (SELECT * FROM l WHERE prev_date IS NULL OR contract IS DISTINCT FROM p1 OR internet_service IS DISTINCT FROM p2
             OR payment_method IS DISTINCT FROM p3 OR monthly_charges IS DISTINCT FROM p4 OR service_bundle_tier IS DISTINCT FROM p5)
SELECT customer_id, extract_date AS valid_from, lead(extract_date) OVER w AS valid_to,
       lead(extract_date) OVER w IS NULL AS is_current, contract, internet_service, payment_method, monthly_charges,
       service_bundle_tier
FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)
"""

STATE_COLUMNS = ("customer_id", "contract", "internet_service", "payment_method", "tenure", "monthly_charges",
                 "total_charges", "churn", "status", "first_extract_date", "last_extract_date", "load_timestamp")


def customer_state(raw: DataFrame) -> DataFrame:
    """Current state per customer from staged extracts: the values of its
    latest extract (then latest load), its first and last extract dates and a
    status ('churned', 'active' or 'unknown')."""
    order = F.struct("extract_date", "load_timestamp")
    cols = ("contract", "internet_service", "payment_method", "tenure", "monthly_charges", "total_charges",
            "churn", "load_timestamp")
    g = raw.groupBy("customer_id").agg(
        *[F.max_by(c, order).alias(c) for c in cols],
        F.min("extract_date").alias("first_extract_date"), F.max("extract_date").alias("last_extract_date"))
    status = (F.when(is_exactly("churn", "Yes"), "churned").when(is_exactly("churn", "No"), "active")
              .otherwise("unknown"))
    return g.withColumn("status", status).select(*STATE_COLUMNS)


def merge_into_state(state: DataFrame, extract: DataFrame) -> DataFrame:
    """Upsert staged extract rows into a state table (as returned by
    :func:`customer_state`). The merge keeps, per customer, the values of the
    latest (extract_date, load_timestamp), the earliest first and the latest
    last extract date, so merging extracts in any order, or the same extract
    twice, gives the same state."""
    incoming = customer_state(extract)
    both = state.select(*STATE_COLUMNS).unionByName(incoming)
    order = F.struct("last_extract_date", "load_timestamp")
    cols = [c for c in STATE_COLUMNS if c not in ("customer_id", "first_extract_date", "last_extract_date")]
    merged = both.groupBy("customer_id").agg(
        *[F.max_by(c, order).alias(c) for c in cols],
        F.min("first_extract_date").alias("first_extract_date"),
        F.max("last_extract_date").alias("last_extract_date"))
    return merged.select(*STATE_COLUMNS)


MERGE_EXTRACT_INTO_CUSTOMER_STATE_SQL = f"""
WITH {q.CUSTOMERS},
d AS (SELECT customer_id, min(extract_date) AS first_extract_date, max(extract_date) AS last_extract_date
      FROM telco_customer_raw GROUP BY 1)
SELECT c.customer_id, contract, internet_service, payment_method, tenure, monthly_charges, total_charges, churn,
       CASE WHEN churn = 'Yes' THEN 'churned' WHEN churn = 'No' THEN 'active' ELSE 'unknown' END AS status,
       first_extract_date, last_extract_date, load_timestamp
FROM customers c JOIN d USING (customer_id)
"""
