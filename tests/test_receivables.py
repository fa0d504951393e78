"""Payments worked by hand, and balances kept up to date in parts. All rows here are made up."""

import datetime as dt
from decimal import Decimal

from tests.factories import raw_frame, raw_row
from tests.test_resent_events import event, frame
from tidemark.operators.history import month_rows
from tidemark.plans import payback, receivables, refresh
from tidemark.session import new_run_dir
from tidemark.sources.schemas import ACQUISITION_SPEND, CUSTOMER_ACQUISITION, INVOICE_DUE_DATES


def payment(event_id, time, amount, customer="a"):
    return event(event_id, time, amount=-amount, kind="payment", customer=customer)


def test_rates_of_overpaid_prepaid_and_unpaid_bills(spark):
    rows = [event(1, (2023, 1, 10)), payment(2, (2023, 1, 1), 25),  # prepaid and overpaid
            event(3, (2023, 1, 10), customer="b"), payment(4, (2023, 2, 9), 4, "b"), payment(5, (2023, 2, 9, 1), 6, "b"),  # 30 days, and an hour more
            payment(6, (2023, 1, 10), 9, "no invoice"), event(7, (2023, 1, 10), customer="c"), event(8, (2023, 1, 11), amount=-10, customer="c")]
    found = receivables.collection_rate_monthly(frame(spark, rows)).first()
    assert tuple(found)[1:] == (20, 14, 20, 20, 0.7, 1.0, 1.0)


def test_ages_add_up_and_use_due_dates_known_then(spark):
    due = [{"event_id": i, "due_date": d and dt.date(*d), "set_at": dt.datetime(*s)} for i, d, s in (
        (1, (2024, 1, 2), (2023, 12, 1)), (1, (2024, 3, 1), (2024, 2, 5)), (2, (2024, 2, 1), (2023, 12, 1)), (3, (2023, 11, 2), (2023, 12, 1)), (3, None, (2024, 1, 1)))]
    rows = [event(i, (2023, 12, i), month=(2023, i), amount=i) for i in (1, 2, 3)] + [event(4, (2024, 2, 1), month=(2023, 4))]
    found = receivables.receivables_aging(frame(spark, rows), frame(spark, due, INVOICE_DUE_DATES)).collect()
    assert [tuple(r) for r in found] == [("a", 6, 2, 1, 0, 0, 0, 3, dt.date(2024, 1, 2))]


def test_payback_reached_never_reached_and_without_spend(spark):
    months = [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 31)]
    rows = month_rows(raw_frame(spark, [raw_row(customer_id=c, extract_date=m, monthly_charges=10) for c in "abc" for m in months]))
    won = spark.createDataFrame([("a", "Online", dt.date(2023, 1, 5)), ("a", "online ", dt.date(2023, 1, 5)), ("b", "Partner", dt.date(2023, 2, 5)), ("c", None, dt.date(2023, 3, 5))],
                                CUSTOMER_ACQUISITION)
    spend = spark.createDataFrame([(dt.date(2023, 1, 1), "online", Decimal(20), 1), (dt.date(2023, 2, 1), "Partner", Decimal(21), 1), (dt.date(2023, 2, 1), "Retail", Decimal(5), 1)],
                                  ACQUISITION_SPEND)
    found = {r.channel: (r.spend, r.customers, r.cac, r.revenue_to_date, r.return_12m, r.payback_months) for r in payback.channel_payback(rows, won, spend).collect()}
    assert found == {"online": (20, 1, 20.0, 30, 1.5, 2), "partner": (21, 1, 21.0, 20, 20 / 21, None), "retail": (5, 0, None, 0, 0.0, None), None: (0, 1, 0.0, 10, None, None)}


def test_earlier_delivery_moves_an_amount_to_another_account(spark):
    run = new_run_dir(spark, "test-moved")
    refresh.apply_billing_events(spark, run, frame(spark, [event(1, (2023, 1, 9), amount=99), event(2, (2023, 1, 3), amount=5)]))
    found = refresh.apply_billing_events(spark, run, frame(spark, [event(1, (2023, 1, 5), customer="b")])).collect()
    assert {r.customer_id: (r.balance, r.last_event_time.day) for r in found} == {"a": (5, 3), "b": (10, 5)}


def test_payments_settle_the_oldest_charges(spark):
    rows = [event(1, (2023, 1, 10)), event(2, (2023, 2, 10)), payment(3, (2023, 1, 5), 4), payment(4, (2023, 2, 12), 6), payment(5, (2023, 3, 1), 7),
            event(6, (2023, 3, 2), amount=0), payment(7, (2023, 3, 1), 2, "b"), event(8, (2023, 3, 4), amount=5, kind="refund", customer="c")]
    found = receivables.apply_payments(frame(spark, rows)).collect()
    assert {tuple(r) for r in found} == {("a", 1, 3, 4, -5), ("a", 1, 4, 6, 33), ("a", 2, 5, 7, 19), ("a", 2, None, 3, None), ("b", None, 7, 2, None), ("c", 8, None, 5, None)}


def test_one_large_account_is_settled_in_pieces(spark):
    days = [(2020 + i // 360, i // 30 % 12 + 1, i % 28 + 1, i % 24) for i in range(900)]
    rows = [event(i, day, amount=i % 7 + 1) for i, day in enumerate(days)] + [payment(1000 + i, day, i % 11 + 1) for i, day in enumerate(days[:500])]
    found = receivables.apply_payments(frame(spark, rows)).collect()
    order = lambda start, n: sorted(range(n), key=lambda i: (days[i], start + i))
    charges, payments, want = [[i, i % 7 + 1] for i in order(0, 900)], [[1000 + i, i % 11 + 1] for i in order(1000, 500)], set()
    while charges or payments:
        used = min(queue[0][1] for queue in (charges, payments) if queue)
        want.add((*(queue[0][0] if queue else None for queue in (charges, payments)), used))
        for queue in (charges, payments):
            if queue:
                queue[0][1] -= used
                if not queue[0][1]:
                    queue.pop(0)
    assert {(r.charge_event_id, r.payment_event_id, int(r.applied)) for r in found} == want
