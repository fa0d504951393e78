"""Physical plans: no Cartesian products, no row-at-a-time Python, and
filters and column pruning reach the Parquet scan."""

import datetime as dt
import re

import pytest

from tests.factories import raw_frame, raw_row
from tests.support import tables_dir
from tidemark import jobs
from tidemark.operators.history import month_rows
from tidemark.plans import cleaning, mrr
from tidemark.sources.tables import read_customer_extracts

PURE_REPORTS = [
    "mrr_trend", "mrr_waterfall", "mrr_by_tier", "mrr_bridge_reconciled", "segment_mrr_cube", "churn_monthly",
    "churn_gross", "cohort_retention", "cohort_cumulative_revenue", "ltv_historical", "ltv_deciles", "cac_monthly",
    "nrr_monthly", "revenue_quintiles", "kpi_movements", "cohort_milestones", "segment_measures", "segment_mix",
    "kpi_target_attainment", "check_orphan_keys", "extract_gap_report", "customer_attribute_history",
    "addon_adoption_trend", "customer_balance", "delinquent_accounts", "total_charges_reconciliation",
    "billed_vs_reported_mrr", "hot_account_line_revenue", "retention_survival_curve", "ltv_survival_projection",
    "cohort_retention_forecast", "mrr_forecast", "churn_driver_importance",
    "tier_migration", "price_change_churn", "kpi_restatements", "snapshot_mrr_trend", "apply_payments",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_REPORTS)
def test_no_cartesian_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.fixture
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_scan_reads_only_needed_columns(spark, full_metadata):
    df = jobs.mrr_trend(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:string,tenure:int,monthly_charges:decimal(10,2),churn:string," \
           "extract_date:date,load_timestamp:timestamp_ntz>" in plan


def test_month_filter_is_pushed_to_the_scan(spark, full_metadata):
    df = jobs.ltv_predictive(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(extract_date), GreaterThanOrEqual(extract_date," in plan


def test_dedup_limits_groups_before_shuffle(spark):
    rows = month_rows(read_customer_extracts(spark, tables_dir("sf0.001"))).select("monthly_charges")
    plan = _plan(rows)
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan[partial:partial + 200] or plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["mrr_waterfall", "cohort_retention", "revenue_quintiles", "kpi_movements",
                                  "customer_balance", "ltv_historical", "tier_migration", "kpi_restatements"])
def test_result_does_not_depend_on_partitioning(spark, name):
    d = tables_dir("odd")
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(sorted(tuple(r) for r in getattr(jobs, name)(spark, d).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _stage_has_aggregate(node) -> bool:
    """True when the plan below ``node``, down to the next exchanges, holds an
    aggregate (so what crosses the exchange is aggregated, not detail rows)."""
    name = node.nodeName()
    if "Aggregate" in name:
        return True
    if "Exchange" in name:
        return False
    return any(_stage_has_aggregate(c) for c in _children(node))


def _single_partition_exchanges(node, found):
    if node.nodeName() == "Exchange" and "SinglePartition" in node.outputPartitioning().toString():
        found.append(node)
    for c in _children(node):
        _single_partition_exchanges(c, found)
    return found


@pytest.mark.parametrize("name", PURE_REPORTS + ["kpi_core", "kpi_trend", "arpu_by_segment", "time_to_churn",
                                                 "approx_ltv_median", "churn_measures", "cohort_measures"])
def test_single_partition_exchanges_carry_aggregates(spark, name):
    plan = getattr(jobs, name)(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    for exchange in _single_partition_exchanges(plan, []):
        assert _stage_has_aggregate(_children(exchange)[0]), f"{name}: {exchange.toString()[:300]}"


@pytest.mark.parametrize("name", PURE_REPORTS)
def test_reports_are_not_computed_in_one_task(spark, name):
    plan = getattr(jobs, name)(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition 1," not in plan


def _shuffle_records_written(node, out):
    name = node.getClass().getSimpleName()
    metrics = node.metrics()
    if name == "ShuffleExchangeExec" and metrics.contains("shuffleRecordsWritten"):
        out.append(metrics.apply("shuffleRecordsWritten").value())
    if name.endswith("QueryStageExec"):
        _shuffle_records_written(node.plan(), out)
    for child in _children(node):
        _shuffle_records_written(child, out)
    return out


def test_copies_of_a_hot_key_collapse_before_the_shuffle(spark):
    # made-up extract: one customer's row loaded 30,000 times beside 60,000 ordinary customers
    from pyspark.sql import functions as F

    from tests.factories import raw_row
    from tidemark.sources.schemas import TELCO_CUSTOMER_RAW

    def rows(n, customer):
        values = raw_row(customer_id="x")
        return spark.range(n).select(*[
            (customer if f.name == "customer_id" else F.lit(v).cast(f.dataType)).alias(f.name)
            for f, v in zip(TELCO_CUSTOMER_RAW.fields, values)])

    raw = rows(30000, F.lit("hot")).unionByName(rows(60000, F.concat(F.lit("c"), F.col("id").cast("string"))))
    df = month_rows(raw).select("customer_id")
    assert len(df.collect()) == 60001
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    written = _shuffle_records_written(plan, [])
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions")) + raw.rdd.getNumPartitions()
    assert written and written[0] <= 60000 + partitions


@pytest.fixture
def no_small_tables(spark):
    """Plans as for large tables, where no side of a join is known to be small."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _shuffle_keys(df) -> set[str]:
    return set(re.findall(r"hashpartitioning\((.*?)#", _plan(df)))


def test_events_without_due_dates_do_not_share_a_join_key(spark, no_small_tables):
    assert _shuffle_keys(jobs.receivables_aging(spark, tables_dir("sf0.001"))) == {"event_id", "customer_id"}


def test_rows_of_a_payment_method_are_not_gathered(spark, no_small_tables):
    rows = month_rows(read_customer_extracts(spark, tables_dir("sf0.001")))
    assert not [key for key in _shuffle_keys(cleaning.clean_extracts(rows)) if key.startswith("lower(")]


def test_cube_rolls_up_sums_and_not_rows(spark):
    plan = _plan(jobs.segment_mrr_cube(spark, tables_dir("sf0.001")))
    below = plan[plan.index("Expand"):].splitlines()[1]
    assert "HashAggregate" in below


def test_cube_counts_a_customer_once_in_each_group(spark):
    # made-up customer with three extracts in one month: two contracts and two tiers
    premium = dict.fromkeys(("online_security", "online_backup", "device_protection", "tech_support", "streaming_tv"), "Yes")
    kinds = [{"contract": "One year"}, {"contract": "One year", **premium}, {"contract": None}]
    rows = month_rows(raw_frame(spark, [raw_row(extract_date=dt.date(2024, 1, day), monthly_charges=day, **kind) for day, kind in enumerate(kinds, 1)]))
    found = {tuple(r)[1:] for r in mrr.segment_mrr_cube(rows).select("month", "grouping_level", "contract_type", "service_bundle_tier", "customers", "total_mrr").collect()}
    assert found == {(0, "One year", "Basic", 1, 1), (0, "One year", "Premium", 1, 2), (0, None, "Basic", 1, 3), (1, "One year", None, 1, 3), (1, None, None, 1, 3),
                     (2, None, "Basic", 1, 4), (2, None, "Premium", 1, 2), (3, None, None, 1, 6)}


def _nodes(node, name):
    return [node] * (node.nodeName() == name) + [found for c in _children(node) for found in _nodes(c, name)]
