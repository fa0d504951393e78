"""Recurring revenue of four made-up customers with price changes, churn and a gap, worked by hand."""

import datetime as dt

from tests.factories import raw_frame, raw_row
from tidemark.operators.history import month_rows
from tidemark.plans import movements, mrr, nrr

MONTHS = [dt.date(2023, 10, 31), dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31)]
CHARGES = {"w": (60, None, 70, 70), "x": (100, 120, 120, 90), "y": (50, 50, None, None), "z": (None, 40, 30, None)}
CHURNED = {("y", 1), ("z", 2)}


def extracts(spark):
    rows = []
    for customer, charges in CHARGES.items():
        first = next(i for i, charge in enumerate(charges) if charge)
        rows += [raw_row(customer_id=customer, extract_date=MONTHS[i], monthly_charges=charge, tenure=i - first, churn="Yes" if (customer, i) in CHURNED else "No")
                 for i, charge in enumerate(charges) if charge]
    return raw_frame(spark, rows)


def figures(df, *columns):
    return [tuple(None if v is None else str(v) if isinstance(v, str) else float(v) for v in r) for r in df.orderBy(df.columns[0]).select(*columns).collect()]


def test_waterfall(spark):
    found = mrr.mrr_waterfall(month_rows(extracts(spark)))
    assert figures(found, "month", "ending_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "net_new_mrr") == [
        ("2023-10", 210, 210, 0, 0, 0, 210), ("2023-11", 210, 40, 20, 0, 50, -10), ("2023-12", 220, 0, 10, 0, 30, -30), ("2024-01", 160, 0, 0, 30, 0, 0)]


def test_net_revenue_retention(spark):
    found = nrr.nrr_monthly(month_rows(extracts(spark)))
    assert [tuple(map(float, r[1:])) for r in found.orderBy("month").where("month >= '2023-11'").select(
        "month", "starting_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "ending_mrr", "nrr_pct", "grr_pct").collect()] == [
        (150, 20, 0, -20, 170, 113.33, 100), (220, 10, 10, 0, 220, 100, 95.45), (190, 0, 30, 30, 160, 84.21, 84.21)]


def test_price_changes_and_tiers(spark):
    raw = extracts(spark)
    assert [tuple(r) for r in movements.price_change_churn(raw).collect()] == []  # no month has a known outcome yet
    flows = {(str(r.month_start)[:7], r.from_tier, r.to_tier): (r.customers, int(r.from_mrr), int(r.to_mrr)) for r in movements.tier_migration(raw).collect()}
    assert flows == {("2023-10", "None", "Basic"): (3, 0, 210), ("2023-11", "Basic", "Basic"): (2, 150, 170), ("2023-11", "None", "Basic"): (1, 0, 40),
                     ("2023-11", "Basic", "None"): (1, 60, 0), ("2023-12", "Basic", "Basic"): (2, 160, 150), ("2023-12", "None", "Basic"): (1, 0, 70),
                     ("2023-12", "Basic", "None"): (1, 50, 0), ("2024-01", "Basic", "Basic"): (2, 190, 160), ("2024-01", "Basic", "None"): (1, 30, 0)}
