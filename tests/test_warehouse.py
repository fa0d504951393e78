"""Star-schema build: golden values on the eight-customer extract, the CSV
loader, SQL restatements of the tables, and refresh behaviour."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.factories import EIGHT_CUSTOMERS_CSV, raw_frame, raw_row
from tests.support import assert_same_rows, tables_dir
from tidemark.plans import refresh, warehouse
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_customer_csv, read_customer_extracts


@pytest.fixture(scope="module")
def eight(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "customers.csv"
    path.write_text(EIGHT_CUSTOMERS_CSV)
    return read_customer_csv(spark, str(path), extract_date="2024-01-31").cache()


def test_csv_quoted_empty_is_empty_text(spark, tmp_path):
    header = EIGHT_CUSTOMERS_CSV.splitlines()[0]
    row = "a,F,0,No,No,1,Yes,No,DSL,No,No,No,No,No,No,One year,Yes,Card,1.00,{tc},No"
    path = tmp_path / "quoted.csv"
    path.write_text("\n".join([header, row.format(tc='""'), row.format(tc="").replace("a,", "b,", 1)]) + "\n")
    got = {r["customer_id"]: r["total_charges"] for r in read_customer_csv(spark, str(path)).collect()}
    assert got == {"a": "", "b": None}


def test_csv_keeps_one_space_and_types(eight):
    rows = {r["customer_id"]: r for r in eight.collect()}
    assert len(rows) == 8
    assert rows["c1"]["total_charges"] == " "
    assert rows["c8"]["monthly_charges"] == Decimal("79.99")
    assert rows["c1"]["extract_date"] == dt.date(2024, 1, 31)
    assert rows["c1"]["load_timestamp"] is not None


def test_subscriptions_tiers_and_snapshot_rows(eight):
    extract = warehouse.extract_of(eight)
    subs, quarantined = warehouse.fact_subscription(extract)
    got = {r["customer_id"]: r for r in subs.collect()}
    starts = {"c1": "2024-01-31", "c2": "2023-11-30", "c3": "2023-07-31", "c4": "2023-02-28", "c5": "2022-01-31",
              "c6": "2021-01-31", "c7": "2020-02-29", "c8": "2018-01-31"}
    for cid, start in starts.items():
        assert got[cid]["subscription_start_date"].isoformat() == start
    assert got["c1"]["total_charges"] == Decimal("0.00")
    assert got["c2"]["subscription_end_date"] == dt.date(2024, 1, 31) and got["c2"]["churned"]
    assert quarantined.count() == 0
    tiers = {r["customer_id"]: r["service_bundle_tier"] for r in warehouse.dim_service(extract).collect()}
    assert tiers == {"c1": "Basic", "c2": "Basic", "c3": "Standard", "c4": "Standard", "c5": "Premium",
                     "c6": "Premium", "c7": "Basic", "c8": "Standard"}
    snap = warehouse.monthly_snapshot(subs)
    per_customer = {r["customer_id"]: r["count"] for r in snap.groupBy("customer_id").count().collect()}
    assert per_customer == {"c1": 1, "c2": 3, "c3": 7, "c4": 12, "c5": 25, "c6": 37, "c7": 37, "c8": 37}
    c2 = snap.filter(F.col("customer_id") == "c2").orderBy("snapshot_date").collect()
    assert [r["months_since_start"] for r in c2] == [0, 0, 1]
    assert [r["cohort_age_months"] for r in c2] == [0, 1, 2]
    assert [r["is_churn_month"] for r in c2] == [False, False, True]
    assert c2[0]["is_new_customer"]


def test_calendar(spark):
    cal = {r["full_date"].isoformat(): r for r in warehouse.dim_date(spark).collect()}
    assert len(cal) == 1461
    assert cal["2021-01-01"]["week_of_year"] == 53 and cal["2024-02-29"]["week_of_year"] == 9
    assert cal["2024-12-31"]["week_of_year"] == 1
    assert (cal["2021-01-01"]["fiscal_year"], cal["2021-01-01"]["fiscal_quarter"]) == (2020, 4)
    assert (cal["2024-02-29"]["fiscal_year"], cal["2024-02-29"]["fiscal_quarter"]) == (2024, 1)
    assert (cal["2024-12-31"]["fiscal_year"], cal["2024-12-31"]["fiscal_quarter"]) == (2024, 4)
    assert cal["2024-01-01"]["day_of_week"] == 1 and cal["2024-01-06"]["is_weekend"]
    assert cal["2024-01-01"]["month_name"] == "January  " and cal["2024-01-01"]["date_key"] == 20240101


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_sql(spark, folder):
    d = tables_dir(folder)
    extract = warehouse.extract_of(read_customer_extracts(spark, d))
    subs = warehouse.fact_subscription(extract)[0]
    assert_same_rows(warehouse.dim_customer(extract).drop("customer_key"), d, warehouse.DIM_CUSTOMER_WITHOUT_KEYS_SQL)
    assert_same_rows(warehouse.dim_service(extract).drop("service_key"), d, warehouse.DIM_SERVICE_WITHOUT_KEYS_SQL)
    assert_same_rows(warehouse.dim_contract(extract).drop("contract_key"), d, warehouse.DIM_CONTRACT_WITHOUT_KEYS_SQL)
    keys = ["subscription_key", "customer_key", "service_key", "contract_key"]
    assert_same_rows(subs.drop(*keys), d, warehouse.FACT_SUBSCRIPTION_WITHOUT_KEYS_SQL)
    assert_same_rows(warehouse.monthly_snapshot(subs).drop("snapshot_key", *keys[1:]), d,
                     warehouse.MONTHLY_SNAPSHOT_WITHOUT_KEYS_SQL)


def test_edge_rows(spark):
    # made-up rows covering the loader's edge cases
    raw = raw_frame(spark, [
        raw_row(customer_id="a", total_charges="", churn=None),
        raw_row(customer_id="b", total_charges=None, churn="yes", phone_service=None, multiple_lines=None),
        raw_row(customer_id="c", total_charges="abc"),
        raw_row(customer_id="d", tenure=None),
        raw_row(customer_id="e", tenure=-1),
        raw_row(customer_id="x" * 21),
    ])
    extract = warehouse.extract_of(raw)
    subs, quarantined = warehouse.fact_subscription(extract)
    got = {r["customer_id"]: r for r in subs.collect()}
    assert got["a"]["total_charges"] == Decimal("0.00") and got["b"]["total_charges"] is None
    assert not got["a"]["is_active"] and not got["a"]["churned"]
    assert not got["b"]["is_active"] and not got["b"]["churned"]
    assert [r["customer_id"] for r in quarantined.collect()] == ["c"]
    service = {r["customer_id"]: r for r in warehouse.dim_service(extract).collect()}
    assert service["b"]["phone_service_type"] == "Single line" and not service["b"]["has_phone_service"]
    snap_ids = {r["customer_id"] for r in warehouse.monthly_snapshot(subs).select("customer_id").distinct().collect()}
    assert "d" not in snap_ids and "e" not in snap_ids and "a" in snap_ids
    accepted, rejected = warehouse.load_customer_extract(raw)
    assert {r["customer_id"] for r in rejected.collect()} == {"c", "x" * 21}
    assert accepted.count() == 4


def test_refresh_twice_gives_same_tables(spark):
    raw = read_customer_extracts(spark, tables_dir("sf0.001"))
    run = new_run_dir(spark, "test-refresh")
    first = {r["table_name"]: r["count"] for r in refresh.refresh_warehouse(spark, raw, run, register=True, reports=True).collect()}
    assert spark.table("analytics.dim_customer").count() == first["dim_customer"]
    assert spark.sql("SELECT count(*) AS n FROM analytics.fact_subscription_monthly_snapshot").first()["n"] == \
        first["fact_subscription_monthly_snapshot"]
    second = {r["table_name"]: r["count"] for r in refresh.refresh_warehouse(spark, raw, run).collect()}
    assert first == second
    assert set(first) == {"dim_customer", "fact_subscription", "fact_subscription_monthly_snapshot"}
    assert refresh.live_version(spark, run).endswith("v00000002")
    snap = spark.read.parquet(f"{run}/v00000002/analytics/fact_subscription_monthly_snapshot")
    assert snap.count() == first["fact_subscription_monthly_snapshot"]
    keys = spark.read.parquet(f"{run}/v00000002/analytics/dim_customer").select("customer_key").distinct().count()
    assert keys == first["dim_customer"]
    assert spark.read.parquet(f"{run}/v00000001/reports/snapshot_coverage").first()["total_snapshot_rows"] == \
        first["fact_subscription_monthly_snapshot"]


def test_refresh_fails_on_conflicting_versions(spark):
    # made-up extract where one key has two different rows loaded at the same time
    raw = raw_frame(spark, [raw_row(customer_id="a"), raw_row(customer_id="a", monthly_charges="60.00"),
                            raw_row(customer_id="b")])
    with pytest.raises(refresh.LoadError):
        refresh.refresh_warehouse(spark, raw, new_run_dir(spark, "test-conflict"))


def test_orphan_and_repeated_keys_are_found(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "customer_key long")
    dim = spark.createDataFrame([(1,), (1,)], "customer_key long")
    assert [r["customer_key"] for r in refresh.orphan_keys(fact, dim, "customer_key").collect()] == [2]
    assert refresh.repeated_keys(dim, ["customer_key"]).count() == 1


def _partition_files(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                full = os.path.join(root, f)
                out[full] = open(full, "rb").read()
    return out


def test_refresh_snapshot_month_touches_one_partition(spark):
    raw = read_customer_extracts(spark, tables_dir("sf0.001"))
    path = new_run_dir(spark, "test-month") + "/snapshot"
    full = refresh.write_history_snapshot(spark, raw, path)
    in_month = full.filter(F.col("snapshot_date") == dt.date(2024, 1, 1)).count()
    before = _partition_files(path)
    first = refresh.refresh_snapshot_month(spark, raw, path, "2024-01").count()
    again = refresh.refresh_snapshot_month(spark, raw, path, "2024-01").count()
    after = _partition_files(path)
    untouched = {k: v for k, v in before.items() if "snapshot_date=2024-01-01" not in k}
    assert untouched and all(after.get(k) == v for k, v in untouched.items())
    assert first == again == in_month


def test_load_reports_on_eight_customers(spark, eight):
    from tidemark.plans import load_reports
    extract = warehouse.extract_of(eight)
    subs = warehouse.fact_subscription(extract)[0]
    snap = warehouse.monthly_snapshot(subs)
    cov = load_reports.snapshot_coverage(snap).first()
    assert (cov["total_snapshot_rows"], cov["unique_customers"], cov["months_covered"]) == (159, 8, 37)
    totals = load_reports.subscription_totals(subs).first()
    assert (totals["total_customers"], totals["churned_customers"], float(totals["churn_rate_pct"])) == (8, 4, 50.0)
    assert load_reports.snapshot_duplicates(snap).count() == 0
    tiers = {r["service_bundle_tier"]: r["customer_count"] for r in load_reports.tier_mix(warehouse.dim_service(extract)).collect()}
    assert tiers == {"Basic": 3, "Premium": 2, "Standard": 3}
    cal = load_reports.calendar_range(warehouse.dim_date(spark)).first()
    assert cal["total_days"] == 1461
    jan = {r["snapshot_date"].isoformat(): r for r in load_reports.snapshot_months(snap).collect()}["2024-01-01"]
    assert (jan["active_customers"], str(jan["total_mrr"]), jan["new_customers"], jan["churned_customers"]) == (8, "449.98", 1, 4)
    assert load_reports.cohort_sample(snap).count() <= 50


def test_customers_with_equal_hashes_get_different_keys(spark):
    # one hash bit puts 40 customers under two hashes
    customers = spark.range(40).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_id"))
    numbers = [{r["customer_id"]: r["n"] for r in customers.repartition(n).select("customer_id", warehouse.customer_number(1).alias("n")).collect()}
               for n in (1, 5)]
    assert len(set(numbers[0].values())) == 40
    assert numbers[0] == numbers[1]


def test_keys_agree_between_tables_and_are_unique(eight):
    extract = warehouse.extract_of(eight)
    subs = warehouse.fact_subscription(extract)[0]
    dims = (warehouse.dim_customer(extract).select("customer_id", "customer_key")
            .join(warehouse.dim_service(extract).select("customer_id", "service_key"), "customer_id")
            .join(warehouse.dim_contract(extract).select("customer_id", "contract_key"), "customer_id"))
    assert subs.join(dims, ["customer_id", "customer_key", "service_key", "contract_key"]).count() == 8
    keys = [r["snapshot_key"] for r in warehouse.monthly_snapshot(subs).select("snapshot_key").collect()]
    assert len(set(keys)) == 159 and min(keys) > 0


def test_load_report_on_eight_customers(spark, eight):
    from tidemark.plans import load_reports
    target = new_run_dir(spark, "test-load-report")
    refresh.refresh_warehouse(spark, eight, target)
    rows = load_reports.warehouse_load_report(refresh.read_warehouse(spark, target)).collect()
    got = {(r["report"], r["item"], r["age"], r["metric"]): r["day"] or r["value"] for r in rows}
    assert len(got) == len(rows)
    assert got["calendar", None, None, "max_date"] == dt.date(2024, 12, 31)
    assert got["calendar", None, None, "total_days"] == 1461
    assert got["customers", None, None, "customer_count"] == 8
    assert got["tiers", "Standard", None, "customer_count"] == 3
    assert got["subscriptions", None, None, "churn_rate_pct"] == 50
    assert got["subscriptions", None, None, "earliest_start"] == dt.date(2018, 1, 31)
    assert got["cohorts", "2023-11", None, "cohort_size"] == 1
    assert got["snapshot", None, None, "total_snapshot_rows"] == 159
    assert got["snapshot", None, None, "duplicates"] == 0
    assert got["months", "2024-01", None, "total_mrr"] == Decimal("449.98")
    assert got["cohort_ages", "2023-11", 2, "active_customers"] == 1


def test_refresh_leaves_tables_of_others_alone(spark, eight):
    spark.sql("CREATE DATABASE IF NOT EXISTS analytics")
    spark.sql("DROP TABLE IF EXISTS analytics.dim_date")
    place = new_run_dir(spark, "test-other-table")
    spark.sql(f"CREATE TABLE analytics.dim_date (day date) USING parquet LOCATION '{place}'")
    try:
        with pytest.raises(refresh.LoadError, match="analytics.dim_date"):
            refresh.refresh_warehouse(spark, eight, new_run_dir(spark, "test-refused"), register=True)
        assert spark.table("analytics.dim_date").columns == ["day"]
    finally:
        spark.sql("DROP TABLE analytics.dim_date")
