"""Reports written after each warehouse build step.

Small aggregates over the tables just written, used to eyeball a load:
calendar range, customer counts, tier and contract mix, subscription totals,
cohort sizes, date ranges, snapshot coverage and repeated snapshot keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import count_where, money_mean, number_mean, pct
from tidemark.functions.columns import month_label
from tidemark.operators.history import combine_aggregates


def calendar_range(calendar: DataFrame) -> DataFrame:
    """First and last day and the number of days."""
    return calendar.agg(F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"),
                        F.count(F.lit(1)).alias("total_days"))


def customer_count(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count(F.lit(1)).alias("customer_count"))


def tier_mix(services: DataFrame) -> DataFrame:
    """Customers and mean add-ons (2 places) per bundle tier."""
    return (services.groupBy("service_bundle_tier")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 number_mean("total_addon_services", 2).alias("avg_addons")))


def contract_mix(contracts: DataFrame) -> DataFrame:
    """Customers per contract type and their share of all customers."""
    g = contracts.groupBy("contract_type").agg(F.count(F.lit(1)).alias("customer_count"))
    g = g.withColumn("_all", F.sum("customer_count").over(Window.partitionBy()))
    return (g.select("contract_type", "customer_count", pct(F.col("customer_count"), F.col("_all")).alias("pct_of_total")))


def subscription_totals(subs: DataFrame) -> DataFrame:
    """Customers, active and churned customers, churn rate, MRR and mean charge."""
    return subs.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum(F.col("is_active").cast("int")).alias("active_customers"),
        F.sum(F.col("churned").cast("int")).alias("churned_customers"),
        pct(count_where(F.col("churned")), F.count(F.lit(1))).alias("churn_rate_pct"),
        F.sum("monthly_charges").cast("decimal(20,2)").alias("total_mrr"),
        money_mean("monthly_charges").alias("avg_monthly_charge"))


def cohort_sizes(subs: DataFrame) -> DataFrame:
    """Subscriptions per start cohort, those still active and their share."""
    return (subs.groupBy(F.col("cohort_year_month"))
            .agg(F.count(F.lit(1)).alias("cohort_size"), count_where(F.col("is_active")).alias("still_active"))
            .withColumn("retention_rate", pct(F.col("still_active"), F.col("cohort_size"))))


def date_range(subs: DataFrame) -> DataFrame:
    """Earliest and latest start and churn dates."""
    return subs.agg(F.min("subscription_start_date").alias("earliest_start"),
                    F.max("subscription_start_date").alias("latest_start"),
                    F.min("subscription_end_date").alias("earliest_churn"),
                    F.max("subscription_end_date").alias("latest_churn"))


def snapshot_coverage(snap: DataFrame) -> DataFrame:
    """Snapshot rows, distinct customers and distinct months (one pass of
    partial aggregates per column, then a count of each)."""
    customers = snap.select("customer_id").distinct().agg(F.count(F.lit(1)).alias("unique_customers"))
    months = snap.select("snapshot_date").distinct().agg(F.count(F.lit(1)).alias("months_covered"))
    rows = snap.agg(F.count(F.lit(1)).alias("total_snapshot_rows"))
    return combine_aggregates(rows, customers, months)


def snapshot_months(snap: DataFrame) -> DataFrame:
    """Per snapshot month: customers, MRR, ARPU, new and churned customers."""
    return (snap.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("monthly_charges").cast("decimal(20,2)").alias("total_mrr"),
        money_mean("monthly_charges").alias("arpu"),
        count_where(F.col("is_new_customer")).alias("new_customers"),
        count_where(F.col("is_churn_month")).alias("churned_customers")))


def cohort_ages(snap: DataFrame) -> DataFrame:
    """Active customers per start cohort and age."""
    return snap.groupBy("cohort_month", "cohort_age_months").agg(F.count(F.lit(1)).alias("active_customers"))


def cohort_sample(snap: DataFrame, from_cohort: str = "2022-01-01", max_age: int = 12, limit: int = 50) -> DataFrame:
    """The first ``limit`` (cohort, age) cells from ``from_cohort`` up to
    ``max_age``: a top-k report, so the limit is the feature."""
    return (cohort_ages(snap)
            .filter((F.col("cohort_month") >= F.lit(from_cohort).cast("date")) & (F.col("cohort_age_months") <= max_age))
            .orderBy("cohort_month", "cohort_age_months").limit(limit))


def snapshot_duplicates(snap: DataFrame) -> DataFrame:
    """(snapshot_date, customer_id) pairs held by more than one row."""
    return (snap.groupBy("snapshot_date", "customer_id").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


def _metrics(df: DataFrame, report: str, item: str | None = None, age: str | None = None) -> DataFrame:
    """Turn each other column of a report into a row: dates as ``day``, numbers as ``value``."""
    cells = [F.struct(F.lit(name).alias("metric"),
                      (F.lit(None) if kind == "date" else F.col(name)).cast("decimal(22,2)").alias("value"),
                      (F.col(name) if kind == "date" else F.lit(None)).cast("date").alias("day"))
             for name, kind in df.dtypes if name not in (item, age)]
    label = F.lit(None) if item is None else month_label(F.col(item)) if dict(df.dtypes)[item] == "date" else F.col(item)
    return df.select(F.lit(report).alias("report"), label.cast("string").alias("item"),
                     (F.lit(None) if age is None else F.col(age)).cast("int").alias("age"),
                     F.explode(F.array(*cells)).alias("cell")).select("report", "item", "age", "cell.*")


def warehouse_load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All reports on the warehouse ``tables`` as one table, to compare loads with each other.

    One row per ``report``, ``item`` (tier, contract type or month), ``age`` and ``metric``, with a number in
    ``value`` or a date in ``day``."""
    subs, snap = tables["fact_subscription"], tables["fact_subscription_monthly_snapshot"]
    reports = [
        _metrics(calendar_range(tables["dim_date"]), "calendar"),
        _metrics(customer_count(tables["dim_customer"]), "customers"),
        _metrics(tier_mix(tables["dim_service"]), "tiers", "service_bundle_tier"),
        _metrics(contract_mix(tables["dim_contract"]), "contracts", "contract_type"),
        _metrics(subscription_totals(subs), "subscriptions"),
        _metrics(date_range(subs), "subscriptions"),
        _metrics(cohort_sizes(subs), "cohorts", "cohort_year_month"),
        _metrics(snapshot_coverage(snap), "snapshot"),
        _metrics(snapshot_duplicates(snap).agg(F.count(F.lit(1)).alias("duplicates")), "snapshot"),
        _metrics(snapshot_months(snap), "months", "snapshot_date"),
        _metrics(cohort_ages(snap), "cohort_ages", "cohort_month", "cohort_age_months"),
    ]
    return reduce(DataFrame.unionByName, reports)
