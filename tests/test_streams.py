"""Streams give the batch answer, survive a restart and count nothing twice."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, duckdb_rows, tables_dir
from tidemark import jobs
from tidemark.session import new_run_dir
from tidemark.streaming import billing_streams, extract_ingest


def _land(src: str, dest_dir: str, name: str, predicate) -> None:
    table = pq.read_table(src)
    mask = predicate(table)
    pq.write_table(table.filter(mask), os.path.join(dest_dir, name))


def test_extract_ingest_survives_restart(spark):
    import pyarrow.compute as pc
    import datetime as dt
    src = os.path.join(tables_dir("odd"), "telco_customer_raw.parquet")
    run = new_run_dir(spark, "test-ingest")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    cut = dt.date(2022, 6, 30)
    _land(src, landing, "a.parquet", lambda t: pc.less_equal(t["extract_date"], cut))
    q = extract_ingest.ingest_extract_stream(spark, landing, f"{run}/target", f"{run}/ckpt")
    q.awaitTermination()
    # second delivery lands after a restart; the first file is replayed into the same checkpoint
    _land(src, landing, "b.parquet", lambda t: pc.greater(t["extract_date"], cut))
    q = extract_ingest.ingest_extract_stream(spark, landing, f"{run}/target", f"{run}/ckpt")
    q.awaitTermination()
    got = extract_ingest.read_ingested(spark, f"{run}/target")
    sql = """SELECT customer_id, extract_date, load_timestamp, contract, tenure, monthly_charges, total_charges, churn
             FROM telco_customer_raw
             QUALIFY row_number() OVER (PARTITION BY customer_id, extract_date ORDER BY load_timestamp DESC) = 1"""
    assert_same_rows(got, tables_dir("odd"), sql)


def test_billed_revenue_stream_restart_counts_once(spark):
    import pyarrow.compute as pc
    import datetime as dt
    src = os.path.join(tables_dir("odd"), "billing_events.parquet")
    run = new_run_dir(spark, "test-billed")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    cut = dt.datetime(2022, 9, 1)
    _land(src, landing, "a.parquet", lambda t: pc.less(t["received_at"], cut))
    billing_streams.billed_revenue_stream(spark, landing, f"{run}/out", f"{run}/ckpt").awaitTermination()
    _land(src, landing, "b.parquet", lambda t: pc.greater_equal(t["received_at"], cut))
    billing_streams.billed_revenue_stream(spark, landing, f"{run}/out", f"{run}/ckpt").awaitTermination()
    got = billing_streams.read_billed_revenue(spark, f"{run}/out/partials")
    assert_same_rows(got, tables_dir("odd"), billing_streams.BILLED_REVENUE_STREAM_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_billed_customers_within_five_percent(spark, folder):
    got = {r["event_day"]: (r["approx_accounts"], r["events"])
           for r in jobs.approx_billed_customers_daily(spark, tables_dir(folder)).collect()}
    _, exact = duckdb_rows(tables_dir(folder), billing_streams.APPROX_BILLED_CUSTOMERS_DAILY_EXACT_SQL)
    assert len(got) == len(exact)
    for day, accounts, events in exact:
        approx, counted = got[day]
        assert counted == events
        assert abs(approx - accounts) <= 0.05 * accounts
