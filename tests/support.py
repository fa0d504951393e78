"""Helpers shared by the tests: data folders, DuckDB statements, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = ("telco_customer_raw", "billing_events", "invoice_due_dates", "customer_acquisition", "acquisition_spend", "kpi_targets")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a statement over the input tables of ``folder``, registered as views."""
    con = duckdb.connect()
    for table in INPUT_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, (int, Decimal)):
        d = Decimal(value)
        return "0" if d == 0 else format(d.normalize(), "f")
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return "0"
        return f"{value:.9g}"
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return repr(value)


def canonical(rows) -> list[tuple[str, ...]]:
    return sorted(tuple(_canon(v) for v in row) for row in rows)


def assert_same_rows(df, folder: str, sql: str, max_show: int = 8) -> None:
    """The DataFrame has the statement's columns, in order, and the same rows."""
    names, expected = duckdb_rows(folder, sql)
    assert df.columns == names, f"columns differ:\n spark {df.columns}\n sql   {names}"
    got = canonical(tuple(r) for r in df.collect())
    want = canonical(expected)
    if got != want:
        extra = [r for r in got if r not in set(want)][:max_show]
        missing = [r for r in want if r not in set(got)][:max_show]
        raise AssertionError(f"{len(got)} vs {len(want)} rows\n only spark: {extra}\n only sql:   {missing}")
