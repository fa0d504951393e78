"""Repair of customer extracts: listed values with stray case or spaces, amounts
with thousands commas, and numbers out of range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ADDON_COLUMNS, MAX_INTEGER_DIGITS
from tidemark.operators.history import first_per_key, month_rows
from tidemark.plans import sqlbits as q
from tidemark.plans.refresh import write_and_read
from tidemark.sources.tables import write_table

YES_NO = ("Yes", "No")
LISTED_VALUES = {
    "gender": ("Female", "Male"),
    "contract": ("Month-to-month", "One year", "Two year"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    **dict.fromkeys(("partner", "dependents", "phone_service", "paperless_billing", "churn"), YES_NO),
    "multiple_lines": (*YES_NO, "No phone service"),
    **dict.fromkeys(ADDON_COLUMNS, (*YES_NO, "No internet service")),
}
COLUMNS = ("customer_id", "extract_date", "gender", "senior_citizen", "partner", "dependents", "tenure", "phone_service", "multiple_lines", "internet_service",
           *ADDON_COLUMNS, "contract", "paperless_billing", "payment_method", "monthly_charges", "total_charges", "churn", "load_timestamp")

# An optional sign, digits with or without thousands commas, at most two decimals.
AMOUNT_PATTERN = r"[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{0,2})?"


def listed_value(column: str) -> Column:
    """The listed value that the text equals but for case and outer spaces, else NULL."""
    text = F.lower(F.trim(column))
    return F.coalesce(*[F.when(text == value.lower(), value) for value in LISTED_VALUES[column]])


def repaired_amount(column: str = "total_charges") -> Column:
    """Amount in dollars; empty text is 0, and text that is no amount below 10^8 in size is NULL."""
    text = F.trim(column)
    amount = F.when(text == "", F.lit(0)).when(text.rlike(rf"^{AMOUNT_PATTERN}\z"), F.regexp_replace(text, ",", "").try_cast("decimal(38,2)"))
    return F.when(F.abs(amount) < 10 ** MAX_INTEGER_DIGITS, amount).cast("decimal(10,2)")


def usual_spellings(rows: DataFrame) -> DataFrame:
    """For each payment method in lower case (``method``): the ``spelling`` most rows use."""
    spellings = rows.where("payment_method IS NOT NULL").groupBy(F.trim("payment_method").alias("spelling")).count()
    return first_per_key(spellings.withColumn("method", F.lower("spelling")), ["method"], [F.desc("count"), F.asc("spelling")]).select("method", "spelling")


def clean_extracts(rows: DataFrame) -> DataFrame:
    """The repaired ``rows``, which hold one row per customer and extract."""
    # Few methods are shared by all rows, so they are sent to the rows; a shuffle by method would fill a task for each.
    spelled = rows.join(F.broadcast(usual_spellings(rows)), F.lower(F.trim("payment_method")) == F.col("method"), "left")
    repaired = {name: listed_value(name) for name in LISTED_VALUES} | {
        "payment_method": F.col("spelling"), "total_charges": repaired_amount(),
        "senior_citizen": F.when(F.col("senior_citizen").isin(0, 1), F.col("senior_citizen")), "tenure": F.when(F.col("tenure") >= 0, F.col("tenure"))}
    return spelled.select(*[repaired.get(name, F.col(name)).alias(name) for name in COLUMNS])


def unread_texts(rows: DataFrame) -> DataFrame:
    """Every text that can't be read, with its ``column_name`` and the number of ``rows`` that have it."""
    values = {name: listed_value(name) for name in LISTED_VALUES} | {"total_charges": repaired_amount()}
    unread = [F.when(F.col(name).isNotNull() & value.isNull(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("text"))) for name, value in values.items()]
    return rows.select(F.explode(F.array_compact(F.array(*unread))).alias("unread")).groupBy("unread.column_name", "unread.text").agg(F.count("*").alias("rows"))


def write_clean_extracts(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Write the repaired extracts to ``target``, replacing those of an earlier run, and return them.

    ``telco_customer_raw.parquet`` has the columns of the raw extracts, so that ``target`` serves every report and
    the warehouse build as their folder of tables; ``unread_texts`` lists what could not be repaired."""
    latest = write_and_read(spark, month_rows(raw).select(*COLUMNS), f"{target}/latest_rows")
    write_table(unread_texts(latest), f"{target}/unread_texts")
    write_table(clean_extracts(latest).withColumn("total_charges", F.col("total_charges").cast("string")), f"{target}/telco_customer_raw.parquet")
    clean = spark.read.parquet(f"{target}/telco_customer_raw.parquet")
    return clean.withColumn("total_charges", F.col("total_charges").cast("decimal(10,2)")).select(*COLUMNS)


_SQL_VALUES = {name: f"CASE lower(trim({name})) {' '.join(f'''WHEN '{v.lower()}' THEN '{v}' ''' for v in values)}END" for name, values in LISTED_VALUES.items()} | {
    "payment_method": "spelling", "senior_citizen": "CASE WHEN senior_citizen IN (0, 1) THEN senior_citizen END", "tenure": "CASE WHEN tenure >= 0 THEN tenure END",
    "total_charges": f"""CAST(CASE WHEN trim(total_charges) = '' THEN 0 WHEN regexp_full_match(trim(total_charges), '{AMOUNT_PATTERN}')
      AND abs(CAST(replace(trim(total_charges), ',', '') AS DECIMAL(38,2))) < 100000000 THEN CAST(replace(trim(total_charges), ',', '') AS DECIMAL(38,2)) END AS DECIMAL(10,2))"""}

CUSTOMER_EXTRACTS_CLEAN_SQL = f"""
WITH {q.MONTH_ROWS},
u AS (SELECT lower(trim(payment_method)) AS method, trim(payment_method) AS spelling FROM month_rows GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY method ORDER BY count(*) DESC, spelling) = 1)
SELECT {', '.join(f'{_SQL_VALUES.get(name, name)} AS {name}' for name in COLUMNS)} FROM month_rows LEFT JOIN u ON lower(trim(payment_method)) = method
"""
