"""How bills are paid: open receivables by age, the share collected in time, and which payment settled which charge.

A bill is all events of one account, service line and service month, so that the
lines of a large account are summed in different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ratios import sum_if
from tidemark.operators.history import first_per_key
from tidemark.operators.ranking import cut_groups
from tidemark.plans import sqlbits as q

BILL = ("customer_id", "line_ref", "billing_month")

# Parts of the open amount by days overdue, both bounds included.
AGES = {"not_due": (None, 0), "overdue_1_30": (1, 30), "overdue_31_60": (31, 60), "overdue_61_90": (61, 90), "overdue_over_90": (91, None)}


def receivables_aging(events: DataFrame, due_dates: DataFrame, as_of: str = "2024-02-01 00:00:00") -> DataFrame:
    """Per account with open bills at ``as_of``: the open amount in all, split by
    days overdue, and the earliest due date. Due dates are taken as they were
    known at ``as_of``; a bill's is the latest one of its invoices."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    known = first_per_key(due_dates.where(F.col("set_at") < moment), ["event_id"], [F.desc("set_at")]).select("event_id", "due_date")
    before = events.where(F.col("event_time") < moment).select(*BILL, "amount", "event_type", "event_id")
    # Every event joins by its own id: a key left empty for all but invoices would gather the others in one task.
    bills = before.join(known, "event_id", "left").groupBy(*BILL).agg(
        F.sum("amount").alias("open"), F.max(F.when(F.col("event_type") == "invoice", F.col("due_date"))).alias("due_date")).where("open > 0")
    days = F.datediff(moment.cast("date"), "due_date")
    parts = {name: (days >= low if low is not None else F.lit(True)) & (days <= high if high is not None else F.lit(True)) & days.isNotNull()
             for name, (low, high) in AGES.items()} | {"no_due_date": F.col("due_date").isNull()}
    return bills.groupBy("customer_id").agg(
        F.sum("open").cast("decimal(22,2)").alias("total_open"),
        *[sum_if(condition, F.col("open")).cast("decimal(22,2)").alias(name) for name, condition in parts.items()],
        F.min("due_date").alias("oldest_due_date"))


RECEIVABLES_AGING_SQL = f"""
WITH {q.EVENTS},
d AS (SELECT * FROM invoice_due_dates WHERE set_at < TIMESTAMP '2024-02-01' QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY set_at DESC) = 1),
b AS (SELECT customer_id, line_ref, billing_month, sum(amount) AS amount, max(CASE WHEN event_type = 'invoice' THEN due_date END) AS due_date
      FROM events LEFT JOIN d USING (event_id) WHERE event_time < TIMESTAMP '2024-02-01' GROUP BY ALL HAVING sum(amount) > 0),
n AS (SELECT *, DATE '2024-02-01' - due_date AS days FROM b)
SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total_open,
       CAST(coalesce(sum(amount) FILTER (WHERE days <= 0), 0) AS DECIMAL(22,2)) AS not_due,
       CAST(coalesce(sum(amount) FILTER (WHERE days BETWEEN 1 AND 30), 0) AS DECIMAL(22,2)) AS overdue_1_30,
       CAST(coalesce(sum(amount) FILTER (WHERE days BETWEEN 31 AND 60), 0) AS DECIMAL(22,2)) AS overdue_31_60,
       CAST(coalesce(sum(amount) FILTER (WHERE days BETWEEN 61 AND 90), 0) AS DECIMAL(22,2)) AS overdue_61_90,
       CAST(coalesce(sum(amount) FILTER (WHERE days > 90), 0) AS DECIMAL(22,2)) AS overdue_over_90,
       CAST(coalesce(sum(amount) FILTER (WHERE due_date IS NULL), 0) AS DECIMAL(22,2)) AS no_due_date, min(due_date) AS oldest_due_date
FROM n GROUP BY customer_id
"""

COLLECTION_DAYS = (30, 60, 90)


def collection_rate_monthly(events: DataFrame) -> DataFrame:
    """Per service month: what was invoiced and which part of it was paid within
    30, 60 and 90 days of each bill's first invoice. A bill's payments count up
    to its invoiced amount, so prepaid and overpaid bills can't hide unpaid ones."""
    is_invoice, is_payment = F.col("event_type") == "invoice", F.col("event_type") == "payment"
    issued = F.min(F.when(is_invoice, F.col("event_time"))).over(Window.partitionBy(*BILL))
    timed = events.where(is_invoice | is_payment).select(*BILL, "event_type", "event_time", "amount", issued.alias("issued"))
    paid = {n: -sum_if(is_payment & (F.col("event_time") <= F.col("issued") + F.expr(f"INTERVAL {n * 24} HOURS")), F.col("amount")) for n in COLLECTION_DAYS}
    bills = timed.groupBy(*BILL).agg(F.sum(F.when(is_invoice, F.col("amount"))).alias("invoiced"), *[p.alias(f"paid_{n}") for n, p in paid.items()]).where("invoiced > 0")
    months = bills.groupBy("billing_month").agg(
        F.sum("invoiced").cast("decimal(22,2)").alias("invoiced"),
        *[F.sum(F.greatest(F.lit(0), F.least(f"paid_{n}", "invoiced"))).cast("decimal(22,2)").alias(f"paid_{n}") for n in COLLECTION_DAYS])
    return months.select("*", *[(F.col(f"paid_{n}").cast("double") / F.col("invoiced").cast("double")).alias(f"rate_{n}") for n in COLLECTION_DAYS])


COLLECTION_RATE_MONTHLY_SQL = f"""
WITH {q.EVENTS},
i AS (SELECT customer_id, line_ref, billing_month, sum(amount) AS invoiced, min(event_time) AS issued FROM events
      WHERE event_type = 'invoice' GROUP BY ALL HAVING sum(amount) > 0),
b AS (SELECT i.*, {', '.join(f"greatest(0, least(invoiced, coalesce(-sum(amount) FILTER (WHERE event_time <= issued + INTERVAL {n} DAY), 0))) AS p{n}" for n in COLLECTION_DAYS)}
      FROM i LEFT JOIN (SELECT * FROM events WHERE event_type = 'payment') p USING (customer_id, line_ref, billing_month)
      GROUP BY i.customer_id, i.line_ref, i.billing_month, i.invoiced, i.issued)
SELECT billing_month, CAST(sum(invoiced) AS DECIMAL(22,2)) AS invoiced,
       {', '.join(f'CAST(sum(p{n}) AS DECIMAL(22,2)) AS paid_{n}' for n in COLLECTION_DAYS)},
       {', '.join(f'CAST(sum(p{n}) AS DOUBLE) / CAST(sum(invoiced) AS DOUBLE) AS rate_{n}' for n in COLLECTION_DAYS)}
FROM b GROUP BY 1
"""


def apply_payments(events: DataFrame) -> DataFrame:
    """Settle each account's charges with its payments and credits, oldest first on
    both sides. One row per charge and payment that meet, and one for what is left
    of a charge or a payment.

    Both queues are laid along one line of money: an event covers the stretch
    between the running totals before and after it. Every end of an event closes a
    segment, which belongs to the next charge and the next payment to end. An
    account's events are worked on in pieces, so one account can be of any size."""
    paid = F.col("amount") < 0
    sized = events.where("amount <> 0").select("customer_id", "event_id", "event_time", paid.alias("is_payment"), F.abs("amount").cast("decimal(22,2)").alias("size"))
    queue = ["customer_id", "is_payment"]
    pieces = cut_groups(sized, queue, ["event_time", "event_id"])
    earlier = F.sum("size").over(Window.partitionBy(*queue).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.groupBy(*queue, "_part").agg(F.sum("size").alias("size")).select(*queue, "_part", earlier.alias("offset")).where("offset IS NOT NULL")
    so_far = F.sum("size").over(Window.partitionBy("_part", *queue).orderBy("event_time", "event_id").rowsBetween(Window.unboundedPreceding, 0))
    ends = pieces.withColumn("so_far", so_far).join(F.broadcast(offsets), [*queue, "_part"], "left").select(
        *queue, F.struct("event_id", "event_time").alias("event"), (F.col("so_far") + F.coalesce("offset", F.lit(0))).cast("decimal(22,2)").alias("end"))

    points = cut_groups(ends, ["customer_id"], ["end", "is_payment"])
    sides = {"charge": ~F.col("is_payment"), "payment": F.col("is_payment")}
    back = Window.partitionBy("_part", "customer_id").orderBy(F.desc("end"), F.desc("is_payment"))
    segments = points.select("customer_id", "_part", "end", F.lead("end").over(back).alias("start"), *[
        F.last(F.when(side, F.col("event")), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name, side in sides.items()])
    later = Window.partitionBy("customer_id").orderBy(F.desc("_part"))
    borders = points.groupBy("customer_id", "_part").agg(
        F.max("end").alias("end"), *[F.min_by(F.when(side, F.col("event")), F.when(side, F.col("end"))).alias(name) for name, side in sides.items()])
    borders = borders.select("customer_id", "_part", F.lead("end").over(later).alias("start_before"), *[
        F.last(name, ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{name}_after") for name in sides])
    borders = borders.where("start_before IS NOT NULL OR charge_after IS NOT NULL OR payment_after IS NOT NULL")
    settled = segments.join(F.broadcast(borders), ["customer_id", "_part"], "left").select(
        "customer_id", *[F.coalesce(name, f"{name}_after").alias(name) for name in sides],
        (F.col("end") - F.coalesce("start", "start_before", F.lit(0))).cast("decimal(22,2)").alias("applied"))
    return settled.where("applied > 0").select(
        "customer_id", F.col("charge.event_id").alias("charge_event_id"), F.col("payment.event_id").alias("payment_event_id"), "applied",
        F.datediff("payment.event_time", "charge.event_time").alias("days_to_pay"))


APPLY_PAYMENTS_SQL = f"""
WITH {q.EVENTS},
e AS (SELECT customer_id, event_id, event_time, abs(amount) AS size, amount < 0 AS paid,
             sum(abs(amount)) OVER (PARTITION BY customer_id, amount < 0 ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS stop
      FROM events WHERE amount <> 0),
t AS (SELECT customer_id, paid, sum(size) AS total FROM e GROUP BY ALL),
rest AS (SELECT e.*, least(size, stop - coalesce(total, 0)) AS open FROM e LEFT JOIN t ON t.customer_id = e.customer_id AND t.paid <> e.paid)
SELECT c.customer_id, c.event_id AS charge_event_id, p.event_id AS payment_event_id,
       CAST(least(c.stop, p.stop) - greatest(c.stop - c.size, p.stop - p.size) AS DECIMAL(22,2)) AS applied,
       CAST(CAST(p.event_time AS DATE) - CAST(c.event_time AS DATE) AS INTEGER) AS days_to_pay
FROM e c JOIN e p ON c.customer_id = p.customer_id AND c.stop - c.size < p.stop AND p.stop - p.size < c.stop WHERE NOT c.paid AND p.paid
UNION ALL
SELECT customer_id, CASE WHEN NOT paid THEN event_id END, CASE WHEN paid THEN event_id END, CAST(open AS DECIMAL(22,2)), NULL FROM rest WHERE open > 0
"""
