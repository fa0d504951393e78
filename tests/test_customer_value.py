"""Forecasts of single customers, against what they paid in the year after."""

import datetime as dt

from pyspark.sql import functions as F

from tests.factories import raw_frame, raw_row
from tests.support import tables_dir
from tidemark.operators.history import month_rows
from tidemark.plans import customer_value
from tidemark.sources.tables import read_customer_extracts


def test_forecasts_fit_the_year_after(spark):
    for folder in ("sf0.01", "sf0.1"):
        rows = month_rows(read_customer_extracts(spark, tables_dir(folder)))
        forecasts = customer_value.customer_revenue_forecast(rows)
        fit = customer_value.forecast_report(forecasts, rows).first()
        print(folder, fit)
        assert fit.customers >= 300 and 0.9 < fit.mean_ratio < 1.1 and fit.error_ratio <= 0.8
        assert forecasts.where("forecast_12m IS NULL OR forecast_12m < 0").isEmpty()


def test_later_extracts_change_nothing_and_odd_customers_get_a_forecast(spark):
    day, later = dt.date(2023, 1, 31), dt.date(2023, 2, 28)  # made-up customers
    raw = raw_frame(spark, [raw_row(customer_id="a", extract_date=day), raw_row(customer_id="b", extract_date=day, monthly_charges=None, contract=None, tenure=None),
                            raw_row(customer_id="c", extract_date=day, churn="no"), raw_row(customer_id="a", extract_date=later, monthly_charges=900)])
    found = {r.customer_id: r.forecast_12m for r in customer_value.customer_revenue_forecast(month_rows(raw)).collect()}
    assert found == {"a": 600.0, "b": 0.0}
    assert customer_value.customer_revenue_forecast(month_rows(raw.where(F.lit(False)))).count() == 0
