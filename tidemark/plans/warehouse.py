"""Star-schema warehouse built from one monthly extract.

staging extract -> dim_date, dim_customer, dim_service, dim_contract ->
fact_subscription -> fact_subscription_monthly_snapshot.

Surrogate keys come from a number that each customer gets from a hash of the
customer_id, so a rebuild gives every customer the same keys and the fact
tables need no join to look them up. Customers whose hashes are equal are told
apart by their order, and a snapshot key is the customer's number followed by
the month, so keys are unique however many rows there are. Subscription dates are derived from tenure: the start is ``as_of``
less tenure months (clamped to month end) and churned subscriptions end on
``as_of``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    PLAIN_DECIMAL_PATTERN,
    MAX_INTEGER_DIGITS,
    addon_count,
    bundle_tier,
    is_exactly,
    month_label,
    total_charges_is_readable,
)
from tidemark.operators.history import first_per_key
from tidemark.plans import sqlbits as q
from tidemark.sources.schemas import CUSTOMER_FILE, TEXT_LIMITS

AS_OF = "2024-01-31"
WINDOW_START = "2021-01-01"
WINDOW_END = "2024-01-01"
CALENDAR_START = "2021-01-01"
CALENDAR_END = "2024-12-31"
FISCAL_FIRST_MONTH = 2


# A customer's number holds a hash of HASH_BITS bits and the place among customers with the same hash.
# With a billion customers one in 270 hashes is taken, so places stay far below their limit. With the
# month, a snapshot key has 63 bits.
HASH_BITS = 38
PLACE_BITS = 10
MONTH_BITS = 15


def customer_number(hash_bits: int = HASH_BITS) -> Column:
    """Unique bigint of each customer_id, for a table with one row per customer."""
    short_hash = F.shiftrightunsigned(F.xxhash64("customer_id"), 64 - hash_bits)
    place = F.row_number().over(Window.partitionBy(short_hash).orderBy("customer_id")).cast("long") - 1
    too_many = F.raise_error(F.lit("too many customers share one hash")).cast("long")
    return F.shiftleft(short_hash, PLACE_BITS) + F.when(place < 1 << PLACE_BITS, place).otherwise(too_many)


def numbered(extract: DataFrame) -> DataFrame:
    """The extract with each customer's ``customer_number``, computed unless it is there already."""
    return extract if "customer_number" in extract.columns else extract.withColumn("customer_number", customer_number())


def snapshot_key(subscription_key: Column, month: Column) -> Column:
    """The subscription's key followed by the month, counted from year 0."""
    return F.shiftleft(subscription_key, MONTH_BITS) + F.year(month) * 12 + F.month(month)


def extract_of(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The extract of ``as_of``: one row per customer_id, the latest load
    (copies once)."""
    rows = raw.filter(F.col("extract_date") == F.lit(as_of).cast("date"))
    return first_per_key(rows, ["customer_id"], [F.col("load_timestamp").desc()])


def rejection_reason() -> Column:
    """Why a staged row breaks the staging constraints (NULL when it does not)."""
    reasons = [F.when(F.length(c) > n, F.lit(f"{c} longer than {n}")) for c, n in TEXT_LIMITS.items()]
    reasons.append(F.when(~total_charges_is_readable(), F.lit("total_charges not a number below 10^8")))
    return F.concat_ws("; ", F.filter(F.array(*reasons), lambda x: x.isNotNull()))


STAGING_COLUMNS = [f.name for f in CUSTOMER_FILE.fields] + ["load_timestamp"]


def load_customer_extract(raw: DataFrame, as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Stage one extract: returns (accepted, rejected). Accepted rows keep every
    value exactly as read; rejected rows carry customer_id, extract_date and a
    reason."""
    extract = extract_of(raw, as_of).withColumn("_reason", rejection_reason())
    accepted = extract.filter(F.col("_reason") == "").select(*STAGING_COLUMNS)
    rejected = extract.filter(F.col("_reason") != "").select(
        "customer_id", "extract_date", "load_timestamp", F.col("_reason").alias("reason"))
    return accepted, rejected


ACCEPTED_SQL = f"""{' AND '.join(f'coalesce(length({c}) <= {n}, true)' for c, n in TEXT_LIMITS.items())}
  AND (total_charges IS NULL OR total_charges IN ('', ' ')
       OR (regexp_full_match(total_charges, '[+-]?[0-9]+(\\.[0-9]{{0,2}})?')
           AND length(regexp_replace(split_part(total_charges, '.', 1), '^[+-]', '')) <= {MAX_INTEGER_DIGITS}))"""

LOAD_CUSTOMER_EXTRACT_SQL = f"""
SELECT {', '.join(STAGING_COLUMNS)} FROM telco_customer_raw
WHERE extract_date = DATE '{AS_OF}' AND {ACCEPTED_SQL}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC) = 1
"""


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
             first_fiscal_month: int = FISCAL_FIRST_MONTH, pad_names: bool = True) -> DataFrame:
    """Calendar: one row per day, both ends included, with ISO week and ISO
    weekday (Monday = 1), English month and day names (padded to 9
    characters by default) and a fiscal year that starts in
    ``first_fiscal_month`` and is named for its starting year."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
    d = F.col("full_date")
    shifted = F.add_months(d, 1 - first_fiscal_month)
    month_name = F.date_format(d, "MMMM")
    day_name = F.date_format(d, "EEEE")
    if pad_names:
        month_name, day_name = F.rpad(month_name, 9, " "), F.rpad(day_name, 9, " ")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), "full_date",
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        month_name.alias("month_name"), F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"), (F.weekday(d) + 1).alias("day_of_week"),
        day_name.alias("day_name"), (F.weekday(d) >= 5).alias("is_weekend"),
        F.year(shifted).alias("fiscal_year"), F.quarter(shifted).alias("fiscal_quarter"))


def dim_customer(extract: DataFrame) -> DataFrame:
    """Customer dimension: gender as given and three demographic flags that
    are true only for senior_citizen = 1 and for exactly 'Yes'."""
    return numbered(extract).select(
        F.col("customer_number").alias("customer_key"), "customer_id", "gender",
        F.col("senior_citizen").eqNullSafe(F.lit(1)).alias("is_senior_citizen"),
        is_exactly("partner", "Yes").alias("has_partner"),
        is_exactly("dependents", "Yes").alias("has_dependents"))


DIM_CUSTOMER_WITHOUT_KEYS_SQL = f"""
SELECT customer_id, gender, coalesce(senior_citizen = 1, false) AS is_senior_citizen,
       {q.yes('partner')} AS has_partner, {q.yes('dependents')} AS has_dependents
FROM telco_customer_raw WHERE extract_date = DATE '{AS_OF}'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC) = 1
"""


def dim_service(extract: DataFrame) -> DataFrame:
    """Service dimension: phone and internet types, six add-on flags, the
    add-on count and the bundle tier."""
    phone_type = (F.when(is_exactly("phone_service", "No"), "None")
                  .when(is_exactly("multiple_lines", "Yes"), "Multiple lines").otherwise("Single line"))
    internet = F.when(F.col("internet_service").isin("DSL", "Fiber optic"), F.col("internet_service")).otherwise("None")
    n = addon_count()
    return numbered(extract).select(
        F.col("customer_number").alias("service_key"), "customer_id",
        is_exactly("phone_service", "Yes").alias("has_phone_service"),
        phone_type.alias("phone_service_type"), internet.alias("internet_service_type"),
        is_exactly("online_security", "Yes").alias("has_online_security"),
        is_exactly("online_backup", "Yes").alias("has_online_backup"),
        is_exactly("device_protection", "Yes").alias("has_device_protection"),
        is_exactly("tech_support", "Yes").alias("has_tech_support"),
        is_exactly("streaming_tv", "Yes").alias("has_streaming_tv"),
        is_exactly("streaming_movies", "Yes").alias("has_streaming_movies"),
        n.alias("total_addon_services"), bundle_tier(n).alias("service_bundle_tier"))


DIM_SERVICE_WITHOUT_KEYS_SQL = f"""
SELECT customer_id, {q.yes('phone_service')} AS has_phone_service,
       CASE WHEN phone_service = 'No' THEN 'None' WHEN multiple_lines = 'Yes' THEN 'Multiple lines' ELSE 'Single line' END AS phone_service_type,
       CASE WHEN internet_service IN ('DSL', 'Fiber optic') THEN internet_service ELSE 'None' END AS internet_service_type,
       {q.yes('online_security')} AS has_online_security, {q.yes('online_backup')} AS has_online_backup,
       {q.yes('device_protection')} AS has_device_protection, {q.yes('tech_support')} AS has_tech_support,
       {q.yes('streaming_tv')} AS has_streaming_tv, {q.yes('streaming_movies')} AS has_streaming_movies,
       {q.ADDON_COUNT} AS total_addon_services, {q.TIER} AS service_bundle_tier
FROM telco_customer_raw WHERE extract_date = DATE '{AS_OF}'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC) = 1
"""


def dim_contract(extract: DataFrame) -> DataFrame:
    """Contract dimension: contract and payment method as given, and the
    paperless flag."""
    return numbered(extract).select(
        F.col("customer_number").alias("contract_key"), "customer_id",
        F.col("contract").alias("contract_type"), is_exactly("paperless_billing", "Yes").alias("paperless_billing"),
        "payment_method")


DIM_CONTRACT_WITHOUT_KEYS_SQL = f"""
SELECT customer_id, contract AS contract_type, {q.yes('paperless_billing')} AS paperless_billing, payment_method
FROM telco_customer_raw WHERE extract_date = DATE '{AS_OF}'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC) = 1
"""


def fact_subscription(extract: DataFrame, as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Returns (subscriptions, quarantined). A subscription starts ``as_of``
    less tenure months and, when churn is exactly 'Yes', ends on ``as_of``.
    is_active and churned test churn for exactly 'No' and 'Yes', so any other
    value makes both false. total_charges: empty or one space is 0, NULL
    stays NULL; a customer whose text is not a number is quarantined."""
    day = F.lit(as_of).cast("date")
    start = F.add_months(day, -F.col("tenure"))
    readable = total_charges_is_readable()
    tc = F.col("total_charges")
    charges = F.when(tc.isin("", " "), F.lit(0).cast("decimal(10,2)")).otherwise(tc.try_cast("decimal(10,2)"))
    # Numbered before the filter, so that the keys equal the dimensions'.
    subs = numbered(extract).filter(readable).select(
        *[F.col("customer_number").alias(key) for key in ("subscription_key", "customer_key", "service_key", "contract_key")],
        "customer_id",
        start.alias("subscription_start_date"),
        F.when(is_exactly("churn", "Yes"), day).alias("subscription_end_date"),
        F.col("tenure").alias("tenure_months"),
        is_exactly("churn", "No").alias("is_active"),
        is_exactly("churn", "Yes").alias("churned"),
        "monthly_charges",
        charges.alias("total_charges"),
        F.trunc(start, "month").alias("cohort_month"),
        month_label(F.trunc(start, "month")).alias("cohort_year_month"),
    )
    quarantined = extract.filter(~readable).select(
        "customer_id", "total_charges", F.lit("total_charges not a number").alias("reason"))
    return subs, quarantined


FACT_SUBSCRIPTION_WITHOUT_KEYS_SQL = f"""
WITH e AS (SELECT * FROM telco_customer_raw WHERE extract_date = DATE '{AS_OF}'
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC) = 1),
s AS (SELECT *, CAST(DATE '{AS_OF}' - to_months(tenure) AS DATE) AS start_date FROM e
      WHERE total_charges IS NULL OR total_charges IN ('', ' ')
         OR (regexp_full_match(total_charges, '[+-]?[0-9]+(\\.[0-9]{{0,2}})?')
             AND length(regexp_replace(split_part(total_charges, '.', 1), '^[+-]', '')) <= 8))
SELECT customer_id, start_date AS subscription_start_date,
       CASE WHEN churn = 'Yes' THEN DATE '{AS_OF}' END AS subscription_end_date, tenure AS tenure_months,
       coalesce(churn = 'No', false) AS is_active, coalesce(churn = 'Yes', false) AS churned, monthly_charges,
       CASE WHEN total_charges IN ('', ' ') THEN CAST(0 AS DECIMAL(10,2)) ELSE CAST(total_charges AS DECIMAL(10,2)) END AS total_charges,
       CAST(date_trunc('month', start_date) AS DATE) AS cohort_month, strftime(start_date, '%Y-%m') AS cohort_year_month
FROM s
"""


def monthly_snapshot(subs: DataFrame, window_start: str = WINDOW_START, window_end: str = WINDOW_END) -> DataFrame:
    """One row per subscription and window month from its start month to its
    end month (open subscriptions run to the window's end); none when the
    start is NULL or after the end. The months are generated per row with
    ``sequence`` (no join against a month table), after clamping the bounds
    to the window."""
    lo = F.greatest(F.trunc("subscription_start_date", "month"), F.lit(window_start).cast("date"))
    end = F.coalesce(F.trunc("subscription_end_date", "month"), F.lit(window_end).cast("date"))
    hi = F.least(end, F.lit(window_end).cast("date"))
    spans = (subs.filter(F.col("subscription_start_date").isNotNull())
             .select("*", lo.alias("_lo"), hi.alias("_hi")).filter(F.col("_lo") <= F.col("_hi")))
    months = spans.withColumn("snapshot_date", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))))
    snap = F.col("snapshot_date")
    return months.select(
        snapshot_key(F.col("subscription_key"), snap).alias("snapshot_key"),
        "snapshot_date",
        F.date_format(snap, "yyyyMMdd").cast("int").alias("snapshot_month_key"),
        "customer_key", "service_key", "contract_key", "customer_id",
        F.lit(True).alias("is_active"),
        F.months_between(snap, "subscription_start_date").cast("int").alias("months_since_start"),
        "monthly_charges", "cohort_month",
        F.months_between(snap, "cohort_month").cast("int").alias("cohort_age_months"),
        (snap == F.col("cohort_month")).alias("is_new_customer"),
        (F.col("churned") & (snap == F.trunc("subscription_end_date", "month"))).alias("is_churn_month"),
    )


MONTHLY_SNAPSHOT_WITHOUT_KEYS_SQL = f"""
WITH f AS ({FACT_SUBSCRIPTION_WITHOUT_KEYS_SQL}),
sp AS (SELECT *, greatest(cohort_month, DATE '{WINDOW_START}') AS lo,
              least(coalesce(CAST(date_trunc('month', subscription_end_date) AS DATE), DATE '{WINDOW_END}'), DATE '{WINDOW_END}') AS hi
       FROM f WHERE subscription_start_date IS NOT NULL)
SELECT CAST(m AS DATE) AS snapshot_date, CAST(strftime(m, '%Y%m%d') AS INTEGER) AS snapshot_month_key, customer_id,
       true AS is_active,
       CAST(CASE WHEN CAST(m AS DATE) >= subscription_start_date
                 THEN date_diff('month', subscription_start_date, CAST(m AS DATE))
                      - CASE WHEN day(CAST(m AS DATE)) < day(subscription_start_date) THEN 1 ELSE 0 END
                 ELSE date_diff('month', subscription_start_date, CAST(m AS DATE))
                      + CASE WHEN day(CAST(m AS DATE)) > day(subscription_start_date) THEN 1 ELSE 0 END END AS INTEGER) AS months_since_start,
       monthly_charges, cohort_month, CAST(date_diff('month', cohort_month, CAST(m AS DATE)) AS INTEGER) AS cohort_age_months,
       CAST(m AS DATE) = cohort_month AS is_new_customer,
       churned AND CAST(m AS DATE) = CAST(date_trunc('month', subscription_end_date) AS DATE) AS is_churn_month
FROM sp, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m) WHERE lo <= hi
"""
