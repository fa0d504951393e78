"""History tables built from extracts in one run equal those built in several, in any order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.factories import raw_frame, raw_row
from tests.support import assert_same_rows, canonical, tables_dir
from tidemark.operators.history import month_rows
from tidemark.plans import backfill, history, refresh
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_customer_extracts


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_of_one_run(spark, folder):
    report = backfill.load_extracts(spark, read_customer_extracts(spark, tables_dir(folder)), new_run_dir(spark, "test-backfill"))
    assert_same_rows(report, tables_dir(folder), backfill.BACKFILL_REPORT_SQL)


def stored(spark, run):
    """All tables of a backfill."""
    tables = {"snapshot": spark.read.parquet(f"{run}/snapshot"), "versions": refresh.stored_table(spark, f"{run}/versions")[0].drop("seen"),
              "subscriptions": refresh.stored_table(spark, f"{run}/subscriptions")[0]}
    return {name: canonical(tuple(r) for r in df.select(*sorted(df.columns)).collect()) for name, df in tables.items()}


def test_several_runs_equal_one(spark):
    raw = read_customer_extracts(spark, tables_dir("odd")).cache()
    one, many = new_run_dir(spark, "test-once"), new_run_dir(spark, "test-parts")
    want = backfill.load_extracts(spark, raw, one).collect()
    early = raw.where("extract_date < '2022-06-01' and load_timestamp < '2022-06-15'")  # some extracts are delivered again later
    backfill.load_extracts(spark, early, many)
    backfill.load_extracts(spark, raw.where("extract_date >= '2023-06-01'"), many)
    found = backfill.load_extracts(spark, raw, many).collect()
    assert canonical(map(tuple, found)) == canonical(map(tuple, want))
    assert stored(spark, many) == stored(spark, one)
    before = refresh.stored_table(spark, f"{many}/ledger")[1]
    backfill.load_extracts(spark, raw, many)
    assert refresh.stored_table(spark, f"{many}/ledger")[1] == before  # nothing was left to load


def test_attribute_versions_in_any_order(spark):
    raw = read_customer_extracts(spark, tables_dir("odd")).cache()
    run = new_run_dir(spark, "test-versions")
    for part in (2, 0, 1):
        versions = refresh.merge_attribute_history(spark, run, raw.where(F.pmod(F.xxhash64("extract_date", "load_timestamp"), F.lit(3)) == part))
    assert_same_rows(versions, tables_dir("odd"), history.CUSTOMER_ATTRIBUTE_HISTORY_SQL)


def test_late_extract_splits_a_version(spark):
    """Made-up customer: the extract of February arrives last and differs from those around it."""
    row = lambda month, contract: raw_row(extract_date=dt.date(2023, month, 28), contract=contract)
    first = history.merge_attribute_versions(None, raw_frame(spark, [row(1, "One year"), row(3, "One year")]))
    assert [(r.valid_from.month, r.valid_to) for r in first.collect()] == [(1, None)]
    after = history.merge_attribute_versions(first, raw_frame(spark, [row(2, "Two year")])).orderBy("valid_from").collect()
    assert [(r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current, r.contract) for r in after] == [
        (1, 2, False, "One year"), (2, 3, False, "Two year"), (3, None, True, "One year")]


def test_subscriptions_have_real_dates(spark):
    rows = raw_frame(spark, [raw_row(extract_date=dt.date(2023, 1, 31), tenure=1), raw_row(extract_date=dt.date(2023, 2, 28), tenure=2, churn="Yes"),
                             raw_row(customer_id="open", extract_date=dt.date(2023, 2, 28), tenure=None)])
    found = {r.customer_id: (r.subscription_start_date, r.subscription_end_date, r.churned) for r in backfill.subscriptions(month_rows(rows)).collect()}
    assert found == {"0000-AAAAA": (dt.date(2022, 12, 31), dt.date(2023, 2, 28), True), "open": (None, None, False)}
