"""Deduplicated views of the extract history and the billing feed.

Both inputs are delivered at least once: files are loaded twice, extracts are
re-delivered with a later load time, events are re-sent. Every report starts
from one of these views.

Each view keeps the first row per key under an ordering, written as
``row_number() == 1`` over a window. Spark plans this as a partial
``WindowGroupLimit`` before the shuffle, which keeps one row per key within
each map task, so copies of a key (a file loaded many times, one account
re-sent over and over) are dropped before they are shuffled and never pile
up in one task. Columns a report does not use are pruned below the window,
so the Parquet scan reads only what the report needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import month_label, month_start


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (ties broken arbitrarily, so
    ``order`` must separate rows that differ)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def month_rows(raw: DataFrame) -> DataFrame:
    """One row per (customer_id, extract_date): the version with the latest
    load_timestamp. Rows equal in those three columns are copies, so which copy
    wins does not matter.

    Adds ``month_start`` (first day of the extract month) and ``month``
    ('yyyy-MM').
    """
    deduped = first_per_key(raw, ["customer_id", "extract_date"], [F.col("load_timestamp").desc()])
    return deduped.select(
        *raw.columns,
        month_start("extract_date").alias("month_start"),
        month_label(month_start("extract_date")).alias("month"),
    )


def latest_customers(raw: DataFrame) -> DataFrame:
    """One row per customer_id: its row with the latest extract_date, then the
    latest load_timestamp."""
    return first_per_key(raw, ["customer_id"], [F.col("extract_date").desc(), F.col("load_timestamp").desc()])


def cohort_month(month: Column, tenure: Column) -> Column:
    """Start cohort of a row: its month minus tenure months (NULL for a NULL or
    negative tenure)."""
    return F.when(tenure >= 0, F.add_months(month, -tenure))


def cohort_rows(rows: DataFrame, from_cohort: str | None = None) -> DataFrame:
    """Month rows with ``cohort_month`` and ``age`` (= tenure); rows whose
    tenure is NULL or negative are left out, and cohorts before
    ``from_cohort`` when it is given."""
    out = (rows.filter(F.col("tenure") >= 0)
           .withColumn("cohort_month", F.add_months(F.col("month_start"), -F.col("tenure")))
           .withColumn("age", F.col("tenure")))
    if from_cohort:
        out = out.filter(F.col("cohort_month") >= F.lit(from_cohort).cast("date"))
    return out


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the earliest delivery (re-sends differ only in
    received_at)."""
    return first_per_key(events, ["event_id"], [F.col("received_at").asc()])


def combine_aggregates(*frames: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Put the columns of several aggregates side by side without a join: one
    row for each value of ``by`` (NULL is a value), or one row in all. Each
    frame, with one row per value, is padded with NULLs for the others'
    columns, the rows are unioned and collapsed by ``max`` (each column has at
    most one filled row per value)."""
    columns = [c for f in frames for c in f.columns if c not in by]
    types = {c: t for f in frames for c, t in f.dtypes}
    padded = None
    for f in frames:
        row = f.select(*by, *[F.col(c) if c in f.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])
        padded = row if padded is None else padded.unionByName(row)
    return padded.groupBy(*by).agg(*[F.max(c).alias(c) for c in columns])
