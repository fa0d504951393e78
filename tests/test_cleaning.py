"""Repair of customer extracts. All rows here are made up."""

import datetime as dt

from tests.factories import raw_frame, raw_row
from tidemark import jobs
from tidemark.plans import cleaning
from tidemark.session import new_run_dir


def test_texts_and_numbers_are_repaired_and_the_rest_is_listed(spark):
    texts = {" 1,234.50 ": 1234.5, "": 0, " ": 0, "12,34": None, "n/a": None, "100000000": None, "-7.": -7, "0000000000099999999.99": 99999999.99, "1.234": None, None: None}
    rows = [raw_row(customer_id=str(i), total_charges=text, contract=[" one YEAR", "weekly"][i % 2], payment_method=["card ", "CARD", "Card", "Card"][i % 4], tenure=i - 1, senior_citizen=i)
            for i, text in enumerate(texts)]
    run = new_run_dir(spark, "test-cleaning")
    for _ in range(2):  # a second run replaces the first
        found = {r.customer_id: r for r in cleaning.write_clean_extracts(spark, raw_frame(spark, rows), run).collect()}
    assert len(found) == len(rows)
    assert [found[str(i)].total_charges and float(found[str(i)].total_charges) for i in range(len(rows))] == [v and float(v) for v in texts.values()]
    assert [(r.contract, r.tenure, r.senior_citizen, r.payment_method) for r in (found["0"], found["1"], found["2"])] == [("One year", None, 0, "Card"), (None, 0, 1, "Card"), ("One year", 1, None, "Card")]
    unread = {(r.column_name, r.text): r["rows"] for r in spark.read.parquet(f"{run}/unread_texts").collect()}
    assert unread == {("contract", "weekly"): 5} | {("total_charges", t): 1 for t in ("12,34", "n/a", "100000000", "1.234")}


def test_repaired_extracts_feed_the_warehouse(spark):
    run, day = new_run_dir(spark, "test-clean-build"), dt.date(2024, 1, 31)
    raw = raw_frame(spark, [raw_row(customer_id="a", total_charges="1,000.00", churn="yes ", extract_date=day), raw_row(customer_id="b", total_charges="?", extract_date=day)])
    cleaning.write_clean_extracts(spark, raw, run)
    fact = {r.customer_id: (r.total_charges, r.churned) for r in jobs.build_fact_subscription(spark, run).collect()}
    assert fact == {"a": (1000, True), "b": (None, False)}
