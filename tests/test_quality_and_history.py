"""Checks find planted violations; history operators keep their laws."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.factories import raw_frame, raw_row
from tests.support import tables_dir
from tidemark.operators.history import latest_customers, month_rows
from tidemark.plans import history, quality
from tidemark.sources.tables import read_customer_extracts


def test_unique_keys_tell_copies_from_versions(spark):
    # made-up rows: an exact copy, a re-delivery and a clean key
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 9)
    raw = raw_frame(spark, [raw_row(customer_id="a"), raw_row(customer_id="a"),
                            raw_row(customer_id="b", load_timestamp=t1),
                            raw_row(customer_id="b", load_timestamp=t2, monthly_charges="55.00"),
                            raw_row(customer_id="c")])
    got = {r["customer_id"]: (r["row_count"], r["distinct_rows"], r["load_count"])
           for r in quality.check_unique_keys(raw).collect()}
    assert got == {"a": (2, 1, 1), "b": (2, 2, 2)}
    rows = {r["customer_id"]: r["monthly_charges"] for r in month_rows(raw).collect()}
    assert str(rows["b"]) == "55.00"


def test_field_types_and_required_fields(spark):
    # made-up rows breaking the declared lengths and numeric text
    raw = raw_frame(spark, [raw_row(customer_id="x" * 21), raw_row(customer_id="n", total_charges="1,234.50"),
                            raw_row(customer_id="o", total_charges="123456789.00"),
                            raw_row(customer_id="p", contract=None, tenure=None)])
    problems = {(r["customer_id"], r["column_name"], r["problem"]) for r in quality.check_field_types(raw).collect()}
    assert problems == {("x" * 21, "customer_id", "too long"), ("n", "total_charges", "not a number"),
                        ("o", "total_charges", "out of range")}
    nulls = {r["column_name"]: r["null_count"] for r in quality.check_required_fields(raw).collect()}
    assert nulls == {"customer_id": 0, "tenure": 1, "monthly_charges": 0, "contract": 1, "churn": 0}


def test_orphans_and_gaps_on_real_tables(spark):
    d = tables_dir("sf0.01")
    raw = read_customer_extracts(spark, d)
    from tidemark.sources.tables import read_billing_events
    orphans = quality.check_orphan_keys(read_billing_events(spark, d), raw)
    assert orphans.count() > 0
    known = raw.select("customer_id").distinct()
    assert orphans.join(known, "customer_id").count() == 0
    gaps = quality.extract_gap_report(raw)
    assert gaps.count() > 0
    assert gaps.filter(~((F.col("previous_month") < F.col("missing_month"))
                         & (F.col("missing_month") < F.col("next_month")))).count() == 0


def test_state_merge_is_order_free_and_idempotent(spark):
    raw = read_customer_extracts(spark, tables_dir("odd"))
    dates = [r["extract_date"] for r in raw.select("extract_date").distinct().collect()]
    random.Random(7).shuffle(dates)
    state = None
    for chunk in (dates[:10], dates[10:25], dates[25:], dates[:5]):
        part = raw.filter(F.col("extract_date").isin(chunk))
        state = history.customer_state(part) if state is None else history.merge_into_state(state, part)
    one_shot = history.customer_state(raw)
    a = sorted(tuple(r) for r in state.collect())
    b = sorted(tuple(r) for r in one_shot.collect())
    assert a == b


def test_attribute_history_periods_chain(spark):
    rows = month_rows(read_customer_extracts(spark, tables_dir("sf0.01")))
    h = history.customer_attribute_history(rows)
    current = h.filter("is_current").groupBy("customer_id").count()
    assert current.filter(F.col("count") != 1).count() == 0
    assert current.count() == latest_customers(read_customer_extracts(spark, tables_dir("sf0.01"))).count()
    assert h.filter(F.col("valid_to") <= F.col("valid_from")).count() == 0


def test_price_changes_have_direction(spark):
    rows = month_rows(read_customer_extracts(spark, tables_dir("sf0.01")))
    log = history.price_change_log(rows)
    assert log.count() > 0
    bad = log.filter(((F.col("direction") == "rise") & (F.col("change") <= 0))
                     | ((F.col("direction") == "fall") & (F.col("change") >= 0)))
    assert bad.count() == 0
