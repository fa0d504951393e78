"""Building blocks of the DuckDB statements that restate the reports.

The statements run over the input tables registered as views under their own
names (telco_customer_raw, billing_events, acquisition_spend, kpi_targets).
"""

from __future__ import annotations

# One row per customer and extract: the latest load.
MONTH_ROWS = """month_rows AS (
  SELECT *, CAST(date_trunc('month', extract_date) AS DATE) AS month_start,
         strftime(extract_date, '%Y-%m') AS month
  FROM telco_customer_raw
  QUALIFY row_number() OVER (PARTITION BY customer_id, extract_date ORDER BY load_timestamp DESC) = 1
)"""

# One row per customer: the latest extract, then the latest load.
CUSTOMERS = """customers AS (
  SELECT * FROM telco_customer_raw
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC, load_timestamp DESC) = 1
)"""

# One row per event: the earliest delivery.
EVENTS = """events AS (
  SELECT * FROM billing_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)"""

ADDONS = ("online_security", "online_backup", "device_protection", "tech_support",
          "streaming_tv", "streaming_movies")


def yes(col: str) -> str:
    return f"coalesce({col} = 'Yes', false)"


ADDON_COUNT = " + ".join(f"CAST({yes(c)} AS INTEGER)" for c in ADDONS)
TIER = (f"CASE WHEN ({ADDON_COUNT}) >= 5 THEN 'Premium' "
        f"WHEN ({ADDON_COUNT}) >= 3 THEN 'Standard' ELSE 'Basic' END")

TC_AMOUNT = ("CASE WHEN total_charges IN ('', ' ') THEN CAST(0 AS DECIMAL(20,2)) "
             "WHEN regexp_full_match(total_charges, '[+-]?[0-9]+(\\.[0-9]{0,2})?') "
             "THEN TRY_CAST(total_charges AS DECIMAL(20,2)) END")


def cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def round_div(num: str, den: str, scale: int, precision: int = 38) -> str:
    """num / den (whole numbers) rounded half away from zero, as DECIMAL(precision, scale)."""
    a = f"CAST(({num}) AS HUGEINT)"
    b = f"CAST(({den}) AS HUGEINT)"
    q = f"((abs({a}) * {2 * 10 ** scale} + abs({b})) // (2 * abs({b})))"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST(1 AS DECIMAL(1,0))" if scale == 0 else f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale + 1},{scale}))"
    return (f"(CASE WHEN {b} IS NULL OR {b} = 0 OR {a} IS NULL THEN NULL "
            f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{scale})) END)")


def mean(col: str, scale: int = 2, precision: int = 14, money: bool = True) -> str:
    """Exact mean of non-NULL values rounded half away from zero."""
    if money:
        return round_div(f"sum({cents(col)})", f"count({col}) * 100", scale, precision)
    return round_div(f"sum({col})", f"count({col})", scale, precision)


def pct(part: str, whole: str, scale: int = 2, precision: int = 10) -> str:
    return round_div(f"100 * ({part})", whole, scale, precision)
