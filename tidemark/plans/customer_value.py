"""Twelve-month revenue forecasts for single customers.

A customer is worth its current charge times the months of that charge it is expected to pay.
These months are learned from what customers of the same contract, internet service and tenure paid in
earlier years, counted from the same calendar month, so that yearly price rounds fall alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import is_exactly, month_index

AS_OF = "2023-01-31"
YEARS = 2
WEIGHT_OF_CONTRACT = 50  # a segment's mean is mixed with its contract's as if that were 50 more customers
SEGMENT = ("contract", "internet_service", "tenure_band")


def _described(rows: DataFrame) -> DataFrame:
    """Month rows with their segment, the last known charge, and what the customer paid in the twelve months after."""
    by_month = Window.partitionBy("customer_id").orderBy("number")
    band = F.when(F.col("tenure") < 6, "new").when(F.col("tenure") < 12, "first year").when(F.col("tenure") < 24, "second year").otherwise("longer")
    text = lambda name: F.coalesce(F.lower(F.trim(name)), F.lit("")).alias(name)
    return rows.withColumn("number", month_index("month_start")).select(
        "customer_id", "extract_date", "month_start", "churn", text("contract"), text("internet_service"), band.alias("tenure_band"),
        F.last("monthly_charges", ignorenulls=True).over(by_month).cast("double").alias("charge"),
        F.coalesce(F.sum("monthly_charges").over(by_month.rangeBetween(1, 12)), F.lit(0)).cast("double").alias("next_12m"))


def customer_revenue_forecast(rows: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """``forecast_12m`` for each customer active (churn exactly 'No') in the extract of ``as_of``. Later extracts are not used."""
    day = F.lit(as_of).cast("date")
    described = _described(rows.where(F.col("extract_date") <= day)).where(is_exactly("churn", "No"))
    past = F.array(*[F.add_months(F.trunc(day, "month"), -12 * year) for year in range(1, YEARS + 1)])
    paid = described.where(F.array_contains(past, F.col("month_start")) & (F.col("charge") > 0)).withColumn("months", F.col("next_12m") / F.col("charge"))
    usual = paid.agg(F.avg("months").alias("months")).first()["months"]
    segments = paid.groupBy(*SEGMENT).agg(F.sum("months").alias("total"), F.count("*").alias("n"))
    contract = Window.partitionBy("contract")
    parent = F.sum("total").over(contract) / F.sum("n").over(contract)
    learned = segments.select(*SEGMENT, ((F.col("total") + WEIGHT_OF_CONTRACT * parent) / (F.col("n") + WEIGHT_OF_CONTRACT)).alias("months"))
    months = F.coalesce("months", F.lit(12.0 if usual is None else usual))
    return described.where(F.col("extract_date") == day).join(learned, list(SEGMENT), "left").select(
        "customer_id", F.greatest(F.lit(0.0), F.coalesce("charge", F.lit(0.0)) * months).alias("forecast_12m"))


def forecast_report(forecasts: DataFrame, rows: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """How the forecasts fit what was paid, in months of each customer's charge: ``mean_ratio``, the mean forecast over
    the mean paid, and ``error_ratio``, the mean squared error over that of expecting twelve months from everyone."""
    actual = _described(rows).where((F.col("extract_date") == F.lit(as_of).cast("date")) & (F.col("charge") > 0)).select("customer_id", "charge", "next_12m")
    months = forecasts.join(actual, "customer_id").select((F.col("forecast_12m") / F.col("charge")).alias("expected"), (F.col("next_12m") / F.col("charge")).alias("paid"))
    error = lambda guess: F.avg(F.pow(guess - F.col("paid"), F.lit(2)))
    return months.agg(F.count("*").alias("customers"), F.try_divide(F.avg("expected"), F.avg("paid")).alias("mean_ratio"),
                      F.try_divide(error(F.col("expected")), error(F.lit(12))).alias("error_ratio"))
