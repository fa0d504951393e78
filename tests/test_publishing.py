"""A new warehouse version replaces the live one only as a whole and only after its checks."""

import datetime as dt

import pytest

from tests.factories import raw_frame, raw_row
from tidemark.plans import refresh, warehouse
from tidemark.session import new_run_dir


def extracts(spark):
    """Two made-up extracts: one customer leaves, one comes, one changes plan, one stays."""
    first, second = dict(extract_date=dt.date(2023, 12, 31)), dict(extract_date=dt.date(2024, 1, 31))
    return raw_frame(spark, [
        raw_row(customer_id="gone", **first), raw_row(customer_id="moved", **first), raw_row(customer_id="same", tenure=2, **first),
        raw_row(customer_id="new", tenure=0, **second), raw_row(customer_id="moved", contract="One year", tenure=6, **second),
        raw_row(customer_id="same", tenure=3, **second)])


def test_changes_between_versions(spark):
    run, raw = new_run_dir(spark, "test-publish"), extracts(spark)
    first = {r.table_name: tuple(r)[1:] for r in refresh.publish_extract(spark, raw, run, "2023-12-31").collect()}
    assert first["dim_contract"] == (3, 0, 0, 0)
    assert first["fact_subscription_monthly_snapshot"] == (6 + 6 + 3, 0, 0, 0)
    second = {r.table_name: tuple(r)[1:] for r in refresh.publish_extract(spark, raw, run, "2024-01-31").collect()}
    assert second["dim_customer"] == (1, 1, 0, 2)
    assert second["dim_contract"] == (1, 1, 1, 1)
    assert second["fact_subscription"] == (1, 1, 2, 0)  # tenure grew by a month
    again = {r.table_name: tuple(r)[1:4] for r in refresh.publish_extract(spark, raw, run, "2024-01-31").collect()}
    assert set(again.values()) == {(0, 0, 0)}


def test_failed_check_leaves_the_live_version(spark, monkeypatch):
    run, raw = new_run_dir(spark, "test-failed-publish"), extracts(spark)
    refresh.publish_extract(spark, raw, run, "2023-12-31")
    live = refresh.live_version(spark, run)
    whole = warehouse.dim_contract
    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "dim_contract", lambda extract: whole(extract).limit(1))  # leaves orphan keys
        with pytest.raises(refresh.LoadError, match="orphan contract_key"):
            refresh.publish_extract(spark, raw, run, "2024-01-31")
    assert refresh.live_version(spark, run) == live
    assert {r.customer_id for r in refresh.read_warehouse(spark, run)["dim_contract"].collect()} == {"gone", "moved", "same"}
    refresh.publish_extract(spark, raw, run, "2024-01-31")
    assert {r.customer_id for r in refresh.read_warehouse(spark, run)["dim_contract"].collect()} == {"new", "moved", "same"}
