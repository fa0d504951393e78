"""Entry points: one function per report, taking (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(telco_customer_raw, billing_events, acquisition_spend, kpi_targets). Each
function reads what it needs under the declared schemas and returns the
report as a DataFrame; nothing is collected to the driver. Jobs that must
write tables (warehouse builds, snapshot refreshes, streams) write them into
a fresh folder under the session's shared folder (``spark.checkpoint.dir``)
and return the written table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.history import latest_customers, month_rows, unique_events
from tidemark.plans import (
    approx,
    arpu,
    backfill,
    load_reports,
    billing,
    churn,
    cleaning,
    cohorts,
    customer_value,
    history,
    ltv,
    measures,
    modelling,
    movements,
    mrr,
    nrr,
    payback,
    privacy,
    quality,
    receivables,
    refresh,
    slices,
    warehouse,
)
from tidemark.session import new_run_dir
from tidemark.sources.tables import stream_source
from tidemark.streaming import billing_streams, extract_ingest
from tidemark.sources.tables import (
    read_acquisition_spend,
    read_billing_events,
    read_customer_acquisition,
    read_customer_extracts,
    read_invoice_due_dates,
    read_kpi_targets,
    write_table,
)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_rows(read_customer_extracts(spark, tables_dir))


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_customers(read_customer_extracts(spark, tables_dir))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_events(read_billing_events(spark, tables_dir))


# Recurring revenue
def mrr_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mrr.mrr_trend(_rows(spark, tables_dir))


def mrr_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mrr.mrr_waterfall(_rows(spark, tables_dir))


def mrr_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mrr.mrr_by_contract(_rows(spark, tables_dir))


def mrr_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mrr.mrr_by_tier(_rows(spark, tables_dir))


def arr_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mrr.arr_trend(_rows(spark, tables_dir))


def mrr_bridge_reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mrr.mrr_bridge_reconciled(_rows(spark, tables_dir))


def segment_mrr_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mrr.segment_mrr_cube(_rows(spark, tables_dir))


def snapshot_mrr_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs, _ = warehouse.fact_subscription(_extract(spark, tables_dir))
    return movements.snapshot_mrr_trend(warehouse.monthly_snapshot(subs), _rows(spark, tables_dir))


def tier_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.tier_migration(read_customer_extracts(spark, tables_dir))


def kpi_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.kpi_restatements(read_customer_extracts(spark, tables_dir))


# Churn
def price_change_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.price_change_churn(read_customer_extracts(spark, tables_dir))


def churn_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.churn_monthly(_rows(spark, tables_dir))


def churn_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.churn_gross(_customers(spark, tables_dir))


def churn_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.churn_by_contract(_customers(spark, tables_dir))


def churn_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.churn_by_tier(_customers(spark, tables_dir))


def churn_by_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.churn_by_demographics(_customers(spark, tables_dir))


def time_to_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.time_to_churn(_customers(spark, tables_dir))


def churn_risk_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.churn_risk_segments(_customers(spark, tables_dir))


# Cohorts
def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_rows(spark, tables_dir))


def cohort_retention_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention_pivot(_rows(spark, tables_dir))


def cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_revenue_retention(_rows(spark, tables_dir))


def nrr_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.nrr_by_cohort(_rows(spark, tables_dir))


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_summary(_customers(spark, tables_dir))


def cohort_cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_cumulative_revenue(_rows(spark, tables_dir))


# Lifetime value
def ltv_historical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_historical(_customers(spark, tables_dir))


def ltv_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_by_cohort(_customers(spark, tables_dir))


def ltv_predictive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_predictive(_rows(spark, tables_dir))


def ltv_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_by_contract(_customers(spark, tables_dir))


def ltv_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_by_tier(_customers(spark, tables_dir))


def ltv_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_deciles(_customers(spark, tables_dir))


def ltv_cac(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_cac(_customers(spark, tables_dir))


def cac_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_customer_extracts(spark, tables_dir)
    return ltv.cac_monthly(month_rows(raw), latest_customers(raw), read_acquisition_spend(spark, tables_dir))


# Net revenue retention
def channel_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payback.channel_payback(_rows(spark, tables_dir), read_customer_acquisition(spark, tables_dir), read_acquisition_spend(spark, tables_dir))


def nrr_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nrr.nrr_monthly(_rows(spark, tables_dir))


def nrr_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nrr.nrr_by_contract(_customers(spark, tables_dir))


# Revenue per customer and segments
def arpu_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arpu.arpu_trend(_rows(spark, tables_dir))


def arpu_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arpu.arpu_by_segment(_customers(spark, tables_dir))


def tenure_revenue_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arpu.tenure_revenue_segments(_customers(spark, tables_dir))


def revenue_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arpu.revenue_quintiles(_customers(spark, tables_dir))


# Dashboard measures
def kpi_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_core(_rows(spark, tables_dir))


def kpi_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_trend(_rows(spark, tables_dir))


def kpi_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_movements(_rows(spark, tables_dir))


def cohort_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.cohort_measures(_rows(spark, tables_dir))


def cohort_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.cohort_milestones(_rows(spark, tables_dir))


def churn_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.churn_measures(_customers(spark, tables_dir))


def segment_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_customer_extracts(spark, tables_dir)
    return measures.segment_measures(latest_customers(raw), month_rows(raw))


def segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_customer_extracts(spark, tables_dir)
    return measures.segment_mix(latest_customers(raw), month_rows(raw))


def kpi_target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_target_attainment(_rows(spark, tables_dir), read_kpi_targets(spark, tables_dir))


def dashboard_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every dashboard measure of every slice as the table that dashboards read."""
    run = new_run_dir(spark, "dashboard-slices")
    # Unlike a written table, persisted rows stay grouped by customer, so that no measure shuffles them again.
    tagged = slices.tag_slices(_rows(spark, tables_dir)).persist(StorageLevel.DISK_ONLY)
    written = refresh.write_and_read(spark, slices.dashboard_slices(tagged), f"{run}/dashboard_slices")
    tagged.unpersist()
    return written


# Data quality
def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_keys(read_customer_extracts(spark, tables_dir))


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_required_fields(read_customer_extracts(spark, tables_dir))


def check_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_orphan_keys(read_billing_events(spark, tables_dir), read_customer_extracts(spark, tables_dir))


def check_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_field_types(read_customer_extracts(spark, tables_dir))


def extract_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.extract_gap_report(read_customer_extracts(spark, tables_dir))


def customer_extracts_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.write_clean_extracts(spark, read_customer_extracts(spark, tables_dir), new_run_dir(spark, "clean-extracts"))


def anonymize_departed_customers(spark: SparkSession, tables_dir: str, months: int = 24) -> DataFrame:
    tables = {"telco_customer_raw": read_customer_extracts(spark, tables_dir), "billing_events": read_billing_events(spark, tables_dir),
              "customer_acquisition": read_customer_acquisition(spark, tables_dir)}
    return privacy.anonymize_departed_customers(spark, tables, new_run_dir(spark, "anonymized"), months)


# Extract history
def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_change_log(_rows(spark, tables_dir))


def addon_adoption_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.addon_adoption_trend(_rows(spark, tables_dir))


def customer_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "attribute-history")
    return refresh.merge_attribute_history(spark, f"{run}/versions", read_customer_extracts(spark, tables_dir))


def snapshot_from_extract_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "history-snapshot")
    return refresh.write_history_snapshot(spark, read_customer_extracts(spark, tables_dir), f"{run}/snapshot")


def refresh_snapshot_month(spark: SparkSession, tables_dir: str, month: str = "2024-01") -> DataFrame:
    raw = read_customer_extracts(spark, tables_dir)
    path = f"{new_run_dir(spark, 'snapshot-month')}/snapshot"
    refresh.write_history_snapshot(spark, raw, path)
    return refresh.refresh_snapshot_month(spark, raw, path, month)


def merge_extract_into_customer_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "customer-state")
    return refresh.merge_extracts(spark, f"{run}/customer_state", f"{run}/merged_extracts",
                                  read_customer_extracts(spark, tables_dir))


# Billing feed
def billing_events_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, quarantined = billing.billing_events_clean(_events(spark, tables_dir))
    run = new_run_dir(spark, "billing-clean")
    write_table(quarantined, f"{run}/quarantine")
    return refresh.write_and_read(spark, clean, f"{run}/billing_events_clean")


def billing_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.billing_late_arrivals(_events(spark, tables_dir))


def customer_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.apply_billing_events(spark, new_run_dir(spark, "balances"), read_billing_events(spark, tables_dir))


def receivables_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.receivables_aging(_events(spark, tables_dir), read_invoice_due_dates(spark, tables_dir))


def collection_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.collection_rate_monthly(_events(spark, tables_dir))


def apply_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.apply_payments(_events(spark, tables_dir))


def delinquent_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.delinquent_accounts(_events(spark, tables_dir))


def total_charges_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.total_charges_reconciliation(_customers(spark, tables_dir), _events(spark, tables_dir))


def billed_vs_reported_mrr(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_customer_extracts(spark, tables_dir)
    return billing.billed_vs_reported_mrr(month_rows(raw), _events(spark, tables_dir), raw)


def plan_change_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.plan_change_activity(_events(spark, tables_dir))


def hot_account_line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.hot_account_line_revenue(_events(spark, tables_dir))


# Warehouse build from one extract
def load_customer_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "staging")
    return refresh.stage_extract(spark, read_customer_extracts(spark, tables_dir), run)


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.extract_of(read_customer_extracts(spark, tables_dir))


def build_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "dim-customer")
    dim = refresh.write_and_read(spark, warehouse.dim_customer(_extract(spark, tables_dir)), f"{run}/dim_customer")
    refresh.write_load_reports(run, {"customer_count": load_reports.customer_count(dim)})
    return dim


def build_dim_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "dim-service")
    dim = refresh.write_and_read(spark, warehouse.dim_service(_extract(spark, tables_dir)), f"{run}/dim_service")
    refresh.write_load_reports(run, {"tier_mix": load_reports.tier_mix(dim)})
    return dim


def build_dim_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "dim-contract")
    dim = refresh.write_and_read(spark, warehouse.dim_contract(_extract(spark, tables_dir)), f"{run}/dim_contract")
    refresh.write_load_reports(run, {"contract_mix": load_reports.contract_mix(dim)})
    return dim


def build_fact_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "fact-subscription")
    subs, quarantined = warehouse.fact_subscription(_extract(spark, tables_dir))
    write_table(quarantined, f"{run}/quarantine")
    fact = refresh.write_and_read(spark, subs, f"{run}/fact_subscription")
    refresh.write_load_reports(run, {"subscription_totals": load_reports.subscription_totals(fact),
                                     "cohort_sizes": load_reports.cohort_sizes(fact),
                                     "date_range": load_reports.date_range(fact)})
    return fact


def build_monthly_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "monthly-snapshot")
    subs, _ = warehouse.fact_subscription(_extract(spark, tables_dir))
    snap = refresh.write_and_read(spark, warehouse.monthly_snapshot(subs),
                                  f"{run}/fact_subscription_monthly_snapshot", ["snapshot_date"])
    refresh.write_load_reports(run, {"snapshot_coverage": load_reports.snapshot_coverage(snap),
                                     "snapshot_duplicates": load_reports.snapshot_duplicates(snap)})
    return snap


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "warehouse")
    return refresh.refresh_warehouse(spark, read_customer_extracts(spark, tables_dir), run, register=True)


def backfill_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every extract into the history tables and report each load."""
    return backfill.load_extracts(spark, read_customer_extracts(spark, tables_dir), new_run_dir(spark, "warehouse-backfill"))


def publish_warehouse(spark: SparkSession, tables_dir: str, live: str = "2023-12-31", new: str = warehouse.AS_OF) -> DataFrame:
    """Publish the warehouse of one extract in place of an earlier one and report what changed."""
    run, raw = new_run_dir(spark, "warehouse-publish"), read_customer_extracts(spark, tables_dir)
    refresh.publish_extract(spark, raw, run, live)
    return refresh.publish_extract(spark, raw, run, new)


def warehouse_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "warehouse-report")
    refresh.refresh_warehouse(spark, read_customer_extracts(spark, tables_dir), run)
    return load_reports.warehouse_load_report(refresh.read_warehouse(spark, run))


# Streams (run to completion over the files present, then read the result)
def stream_extract_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "extract-stream")
    query = extract_ingest.ingest_extract_stream(
        spark, stream_source(tables_dir, "telco_customer_raw"), f"{run}/staged", f"{run}/checkpoint")
    query.awaitTermination()
    return extract_ingest.read_ingested(spark, f"{run}/staged")


def billed_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "billed-revenue-stream")
    query = billing_streams.billed_revenue_stream(
        spark, stream_source(tables_dir, "billing_events"), f"{run}/billed_revenue", f"{run}/checkpoint")
    query.awaitTermination()
    return billing_streams.read_billed_revenue(spark, f"{run}/billed_revenue/partials")


def overdue_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices for bills that were not fully paid when due."""
    run = new_run_dir(spark, "overdue-notices")
    query = billing_streams.overdue_notices_stream(
        spark, stream_source(tables_dir, "billing_events"), stream_source(tables_dir, "invoice_due_dates"), run, f"{run}/checkpoint")
    query.awaitTermination()
    return billing_streams.read_overdue_notices(spark, run)


def approx_billed_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "billed-customers-stream")
    query = billing_streams.approx_billed_customers_daily_stream(
        spark, stream_source(tables_dir, "billing_events"), f"{run}/daily", f"{run}/checkpoint")
    query.awaitTermination()
    return billing_streams.read_daily_accounts(spark, f"{run}/daily/partials")


# Approximate aggregates
def approx_active_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_customers_monthly(read_customer_extracts(spark, tables_dir))


def approx_ltv_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_ltv_median(_customers(spark, tables_dir))


def approx_revenue_quintile_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_revenue_quintile_cuts(_customers(spark, tables_dir))


# Models and forecasts
def retention_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling.retention_survival_curve(_customers(spark, tables_dir))


def ltv_survival_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling.ltv_survival_projection(_customers(spark, tables_dir))


def cohort_retention_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling.cohort_retention_forecast(_rows(spark, tables_dir))


def mrr_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling.mrr_forecast(_rows(spark, tables_dir))


def customer_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each customer's next twelve months, and write how well the forecasts fit what was paid as a report beside them."""
    run, rows = new_run_dir(spark, "customer-revenue"), _rows(spark, tables_dir)
    forecasts = refresh.write_and_read(spark, customer_value.customer_revenue_forecast(rows), f"{run}/forecasts")
    refresh.write_load_reports(run, {"forecast_fit": customer_value.forecast_report(forecasts, rows)})
    return forecasts


def churn_driver_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling.churn_driver_importance(_customers(spark, tables_dir))


def churn_propensity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the customers, and write how well the scores fit what happened later as a report beside them."""
    run, rows = new_run_dir(spark, "churn-propensity"), _rows(spark, tables_dir)
    scores = refresh.write_and_read(spark, modelling.churn_propensity_scores(rows), f"{run}/scores")
    refresh.write_load_reports(run, {"roc_area": modelling.propensity_report(scores, rows)})
    return scores
