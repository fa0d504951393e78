"""Events that are delivered again with other values count once, as first received. All events here are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, tables_dir
from tidemark import jobs
from tidemark.session import new_run_dir
from tidemark.sources.schemas import BILLING_EVENTS, INVOICE_DUE_DATES
from tidemark.streaming import billing_streams


def event(event_id, received, month=(2023, 1), amount=10, kind="invoice", time=None, customer="a"):
    received = dt.datetime(*received)
    return {"event_id": event_id, "customer_id": customer, "line_ref": "1", "event_type": kind, "received_at": received,
            "event_time": time and dt.datetime(*time) or received, "billing_month": dt.date(*month, 1), "amount": Decimal(amount)}


def frame(spark, rows, schema=BILLING_EVENTS):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


RESENT = [
    # the second delivery names another month
    ([event(1, (2023, 1, 5)), event(1, (2023, 2, 5), month=(2023, 2), amount=20)], {(2023, 1): (10, 1)}),
    # the earlier delivery comes later and has another amount
    ([event(2, (2023, 1, 9), amount=99), event(2, (2023, 1, 5))], {(2023, 1): (10, 1)}),
    # the earlier delivery comes later and names another month
    ([event(3, (2023, 2, 9), month=(2023, 2)), event(3, (2023, 1, 5), amount=7)], {(2023, 1): (7, 1)}),
    # the first delivery was too late for its month, so that the second doesn't count either
    ([event(4, (2023, 5, 1)), event(4, (2023, 5, 2), month=(2023, 5)), event(5, (2023, 5, 3), month=(2023, 5), amount=1)], {(2023, 5): (1, 1)}),
]


@pytest.mark.parametrize("rows, want", RESENT)
@pytest.mark.parametrize("at_once", [True, False])
def test_billed_revenue_counts_first_deliveries(spark, rows, want, at_once):
    run = new_run_dir(spark, "test-resent")
    for number, part in enumerate([rows] if at_once else [[row] for row in rows]):
        for _ in range(2):  # a repeated batch changes nothing
            billing_streams.count_billing_batch(spark, frame(spark, part), number, f"{run}/counted", f"{run}/partials")
    found = billing_streams.read_billed_revenue(spark, f"{run}/partials").collect()
    assert {(r.billing_month.year, r.billing_month.month): (r.invoiced, r.events) for r in found} == want


@pytest.mark.parametrize("at_once", [True, False])
def test_daily_counts_cover_each_day_of_an_event(spark, at_once):
    rows = [event(1, (2023, 1, 5)), event(1, (2023, 1, 6)), event(1, (2023, 1, 6, 3)), event(2, (2023, 1, 6))]
    run = new_run_dir(spark, "test-resent-days")
    for number, part in enumerate([rows] if at_once else [[row] for row in rows]):
        billing_streams.count_daily_accounts_batch(spark, frame(spark, part), number, f"{run}/counted", f"{run}/partials")
    assert {r.event_day.day: r.events for r in billing_streams.read_daily_accounts(spark, f"{run}/partials").collect()} == {5: 1, 6: 2}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_overdue_notices(spark, folder):
    assert_same_rows(jobs.overdue_notices(spark, tables_dir(folder)), tables_dir(folder), billing_streams.OVERDUE_NOTICES_SQL)


def test_notices_after_a_restart_and_with_late_events(spark):
    run = new_run_dir(spark, "test-notices")
    due = lambda event_id, day, set_on: {"event_id": event_id, "due_date": day and dt.date(2023, 1, day), "set_at": dt.datetime(2023, 1, set_on)}

    def arrive(events, dues):
        frame(spark, events).write.mode("append").parquet(f"{run}/events")
        frame(spark, dues, INVOICE_DUE_DATES).write.mode("append").parquet(f"{run}/dues")
        billing_streams.overdue_notices_stream(spark, f"{run}/events", f"{run}/dues", f"{run}/out", f"{run}/checkpoint", 1).awaitTermination()
        found = billing_streams.read_overdue_notices(spark, f"{run}/out").collect()
        return {r.customer_id: (r.due_date.day, r.shortfall, r.paid_later) for r in found}

    first = arrive([event(1, (2023, 1, 2)), event(2, (2023, 1, 2), customer="b"), event(3, (2023, 1, 2), customer="c")],
                   [due(1, 20, 2), due(2, 20, 2), due(3, None, 2)])
    assert first == {"a": (20, 10, False), "b": (20, 10, False)}
    # a paid in time, which is known only now; b paid half a day late; c's dispute ended
    second = arrive([event(4, (2023, 2, 9), amount=-10, kind="payment", time=(2023, 1, 20, 23)),
                     event(5, (2023, 2, 9), amount=-10, kind="payment", time=(2023, 1, 21, 12), customer="b")], [due(3, 25, 9)])
    assert second == {"b": (20, 10, True), "c": (25, 10, False)}
    assert arrive([], []) == second
