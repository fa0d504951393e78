"""State that survives repeated merges, and amounts at the edges of their range; expected values are worked by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions.columns import total_charges_amount, total_charges_is_readable
from tidemark.operators.ranking import exact_median
from tidemark.plans import ltv, refresh
from tidemark.session import new_run_dir
from tidemark.sources.schemas import TELCO_CUSTOMER_RAW


def extract(spark, **values):
    row = {"extract_date": dt.date(2024, 1, 31), "load_timestamp": dt.datetime(2024, 2, 1), "churn": "No", **values}
    return spark.createDataFrame([tuple(row.get(f.name) for f in TELCO_CUSTOMER_RAW.fields)], TELCO_CUSTOMER_RAW)


def test_second_merge_keeps_first_customer(spark):
    run = new_run_dir(spark, "test-merge")
    for customer in "ab":
        state = refresh.merge_extracts(spark, f"{run}/state", f"{run}/log", extract(spark, customer_id=customer))
    assert {r.customer_id for r in state.collect()} == {"a", "b"}
    assert spark.read.parquet(f"{run}/log").count() == 2


def test_amount_text(spark):
    texts = ["0000000012.50", "12.50\n", "99999999.99", "100000000", "n/a", " "]
    df = spark.createDataFrame([(t,) for t in texts], "total_charges string")
    rows = df.select("total_charges", total_charges_is_readable().alias("ok"), total_charges_amount().alias("amount")).collect()
    assert [r.ok for r in rows] == [True, False, True, False, False, True]
    assert rows[0].amount == Decimal("12.50") and rows[1].amount is None


def test_corrected_reload_clears_quarantine(spark):
    run = new_run_dir(spark, "test-reload")
    assert refresh.stage_extract(spark, extract(spark, customer_id="a", total_charges="n/a"), run).count() == 0
    assert spark.read.parquet(f"{run}/staging/quarantine").count() == 1
    good = extract(spark, customer_id="a", total_charges="5.00", senior_citizen=0, tenure=1, monthly_charges=Decimal("5.00"), gender="Male",
                   partner="No", dependents="No", contract="One year", payment_method="card")
    refresh.stage_extract(spark, good, run)
    assert spark.read.parquet(f"{run}/staging/quarantine").count() == 0


def test_acquisition_cost_ratio_uses_the_cost_as_given(spark):
    customers = extract(spark, customer_id="a", total_charges="10.00", churn="Yes", monthly_charges=Decimal("1.00"))
    assert ltv.ltv_cac(customers, 0.004).first().ltv_cac_ratio == Decimal("2500.00")
    assert ltv.ltv_cac(customers, 10.125).first().cac == Decimal("10.13")
    assert ltv.ltv_cac(customers, 0).first().ltv_cac_ratio is None


def test_median_of_mostly_equal_values(spark):
    row = exact_median(spark.range(1000).select(F.when(F.col("id") < 800, 5).otherwise(F.col("id")).alias("v")), "v").first()
    assert row.mid_sum / row.mid_count == 5
