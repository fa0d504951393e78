"""Data quality checks on the staged extracts and the billing feed.

Each check returns the violations as rows (empty on clean data) so that a
load can be failed on them or they can be reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import MAX_INTEGER_DIGITS, PLAIN_DECIMAL_PATTERN
from tidemark.plans import sqlbits as q
from tidemark.sources.schemas import TEXT_LIMITS

REQUIRED_FIELDS = ("customer_id", "tenure", "monthly_charges", "contract", "churn")


def check_unique_keys(raw: DataFrame) -> DataFrame:
    """Keys (customer_id, extract_date) held by more than one staged row: how
    many rows, how many different rows (all columns compared, NULL equal to
    NULL) and how many distinct load times."""
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy("customer_id", "extract_date").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("load_timestamp").alias("load_count"),
    )
    return per_key.filter(F.col("row_count") > 1).orderBy("customer_id", "extract_date")


CHECK_UNIQUE_KEYS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM telco_customer_raw GROUP BY ALL)
SELECT customer_id, extract_date, sum(copies) AS row_count, count(*) AS distinct_rows,
       count(DISTINCT load_timestamp) AS load_count
FROM d GROUP BY customer_id, extract_date HAVING sum(copies) > 1 ORDER BY 1, 2
"""


def conflicting_versions(raw: DataFrame) -> DataFrame:
    """Keys with two different rows loaded at the same time: a load that
    cannot be resolved by load order."""
    distinct_rows = raw.dropDuplicates()
    return (distinct_rows.groupBy("customer_id", "extract_date", "load_timestamp")
            .agg(F.count(F.lit(1)).alias("versions")).filter(F.col("versions") > 1))


def check_required_fields(raw: DataFrame) -> DataFrame:
    """NULL counts per extract for each field the warehouse requires, zeros
    included (five rows per extract date)."""
    counts = raw.groupBy("extract_date").agg(
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in REQUIRED_FIELDS])
    return (counts.unpivot(["extract_date"], list(REQUIRED_FIELDS), "column_name", "null_count")
            .orderBy("extract_date", "column_name"))


CHECK_REQUIRED_FIELDS_SQL = "\nUNION ALL\n".join(
    f"SELECT extract_date, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM telco_customer_raw GROUP BY extract_date" for c in REQUIRED_FIELDS)


def check_orphan_keys(events: DataFrame, raw: DataFrame) -> DataFrame:
    """Billing accounts whose customer_id occurs in no customer extract (exact
    comparison): distinct events and first and last event time.

    Events are first reduced per (account, event) and per account, so the
    anti-join compares one row per account rather than every event.
    """
    per_event = events.groupBy("customer_id", "event_id").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    per_account = per_event.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("first_time").alias("first_event_time"),
        F.max("last_time").alias("last_event_time"))
    known = raw.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return per_account.join(known, "customer_id", "left_anti").orderBy("customer_id")


CHECK_ORPHAN_KEYS_SQL = """
SELECT customer_id, count(DISTINCT event_id) AS event_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM billing_events
WHERE customer_id NOT IN (SELECT customer_id FROM telco_customer_raw WHERE customer_id IS NOT NULL)
GROUP BY customer_id ORDER BY 1
"""


def check_field_types(raw: DataFrame) -> DataFrame:
    """Staged values that break the declared text lengths ('too long'), and
    total_charges that is not a plain decimal number ('not a number') or has
    more than 8 digits before the point ('out of range'). Copies count once."""
    problems = []
    for column, limit in TEXT_LIMITS.items():
        problems.append(F.when(F.length(column) > limit, F.struct(
            F.lit(column).alias("column_name"), F.lit("too long").alias("problem"), F.col(column).alias("value"))))
    tc = F.col("total_charges")
    plain = tc.rlike(PLAIN_DECIMAL_PATTERN)
    blank = tc.isNull() | tc.isin("", " ")
    integer_digits = F.length(F.regexp_replace(F.split(tc, r"\.").getItem(0), r"^[+-]", ""))
    problems.append(F.when(~blank & ~plain, F.struct(
        F.lit("total_charges").alias("column_name"), F.lit("not a number").alias("problem"), tc.alias("value"))))
    problems.append(F.when(plain & (integer_digits > MAX_INTEGER_DIGITS), F.struct(
        F.lit("total_charges").alias("column_name"), F.lit("out of range").alias("problem"), tc.alias("value"))))
    found = raw.select("customer_id", "extract_date", "load_timestamp",
                       F.explode(F.filter(F.array(*problems), lambda x: x.isNotNull())).alias("p"))
    return (found.select("customer_id", "extract_date", "load_timestamp", "p.column_name", "p.problem", "p.value")
            .dropDuplicates(["customer_id", "extract_date", "load_timestamp", "column_name", "problem"]))


CHECK_FIELD_TYPES_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT customer_id, extract_date, load_timestamp, '{c}' AS column_name, 'too long' AS problem, {c} AS value "
     f"FROM telco_customer_raw WHERE length({c}) > {n}" for c, n in TEXT_LIMITS.items()]
    + ["SELECT customer_id, extract_date, load_timestamp, 'total_charges', 'not a number', total_charges "
       "FROM telco_customer_raw WHERE total_charges IS NOT NULL AND total_charges NOT IN ('', ' ') "
       "AND NOT regexp_full_match(total_charges, '[+-]?[0-9]+(\\.[0-9]{0,2})?')",
       "SELECT customer_id, extract_date, load_timestamp, 'total_charges', 'out of range', total_charges "
       "FROM telco_customer_raw WHERE regexp_full_match(total_charges, '[+-]?[0-9]+(\\.[0-9]{0,2})?') "
       "AND length(regexp_replace(split_part(total_charges, '.', 1), '^[+-]', '')) > 8"]) + "\n)"


def extract_gap_report(raw: DataFrame) -> DataFrame:
    """Months missing from a customer's extracts between its first and last
    appearance, with the nearest months it does appear in."""
    months = raw.select("customer_id", F.trunc("extract_date", "month").alias("m")).distinct()
    w = Window.partitionBy("customer_id").orderBy("m")
    nxt = months.withColumn("next_month", F.lead("m").over(w))
    gaps = nxt.filter(F.col("next_month") > F.add_months("m", 1))
    return gaps.select(
        "customer_id",
        F.explode(F.sequence(F.add_months("m", 1), F.add_months("next_month", -1),
                             F.expr("INTERVAL 1 MONTH"))).alias("missing_month"),
        F.col("m").alias("previous_month"), "next_month",
    )


EXTRACT_GAP_REPORT_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', extract_date) AS DATE) AS m FROM telco_customer_raw),
n AS (SELECT customer_id, m, lead(m) OVER (PARTITION BY customer_id ORDER BY m) AS next_month FROM m)
SELECT customer_id, CAST(g AS DATE) AS missing_month, m AS previous_month, next_month
FROM n, range(m + INTERVAL 1 MONTH, next_month, INTERVAL 1 MONTH) t(g)
WHERE next_month > m + INTERVAL 1 MONTH
"""
