"""Exact half-away-from-zero rounding of ratios."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.ratios import rounded_div


@pytest.mark.parametrize("a,b,scale", [(10000, 20001 * 100, 2), (201, 200, 2), (-201, 200, 2), (1, 3, 1),
                                       (5, 2, 0), (-5, 2, 0), (2 ** 60, 7, 2), (0, 5, 2)])
def test_rounded_div(spark, a, b, scale):
    got = spark.range(1).select(rounded_div(F.lit(a).cast("decimal(38,0)"), F.lit(b), scale).alias("r")).first()["r"]
    want = (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    assert got == want


def test_zero_or_null_denominator(spark):
    row = spark.range(1).select(rounded_div(F.lit(1), F.lit(0), 2).alias("a"),
                                rounded_div(F.lit(1), F.lit(None).cast("int"), 2).alias("b")).first()
    assert row["a"] is None and row["b"] is None


def test_mean_of_one_and_one_oh_one(spark):
    from tidemark.functions.aggregates import money_mean
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "v decimal(10,2)")
    assert df.agg(money_mean("v").alias("m")).first()["m"] == Decimal("1.01")


def test_huge_total_charges_do_not_fail_reports(spark):
    # made-up churned customers, one with total charges beyond decimal(10,2)
    from tests.factories import raw_frame, raw_row
    from tidemark.operators.history import latest_customers
    from tidemark.plans import approx, ltv
    raw = raw_frame(spark, [raw_row(customer_id="a", churn="Yes", total_charges="123456789012.00"),
                            raw_row(customer_id="b", churn="Yes", total_charges="10.00")])
    customers = latest_customers(raw)
    row = ltv.ltv_historical(customers).first()
    assert row["customer_count"] == 2 and row["max_ltv"] is None and str(row["min_ltv"]) == "10.00"
    assert ltv.ltv_deciles(customers).count() == 2
    assert approx.approx_ltv_median(customers).first()["churned_customers"] == 2
