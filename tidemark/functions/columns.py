"""Row-level rules of the customer file: flags, bundle tier, money text, months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six add-on service columns of the customer file, in file order. Phone
# and internet service are not add-ons.
ADDON_COLUMNS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

# Bundle tier by add-on count: 5-6 Premium, 3-4 Standard, 0-2 Basic.
PREMIUM_MIN_ADDONS = 5
STANDARD_MIN_ADDONS = 3

# A plain decimal number: optional sign, digits, optional point with up to two
# decimals. Anything else (thousands commas, 'n/a', padding) is not a number.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{0,2})?\z"

# total_charges is stored as decimal(10,2) in the warehouse: at most 8 digits
# before the point.
MAX_INTEGER_DIGITS = 8


def is_exactly(column: str | Column, text: str) -> Column:
    """True when the value equals ``text`` exactly; NULL, other case or padding give false."""
    col = F.col(column) if isinstance(column, str) else column
    return col.eqNullSafe(F.lit(text))


def addon_count(columns: tuple[str, ...] = ADDON_COLUMNS) -> Column:
    """Number of add-on columns that are exactly 'Yes' (0 to 6, never NULL)."""
    total = F.lit(0)
    for name in columns:
        total = total + is_exactly(name, "Yes").cast("int")
    return total


def bundle_tier(count: Column) -> Column:
    """'Premium' for 5-6 add-ons, 'Standard' for 3-4, else 'Basic'."""
    return (F.when(count >= PREMIUM_MIN_ADDONS, F.lit("Premium"))
            .when(count >= STANDARD_MIN_ADDONS, F.lit("Standard"))
            .otherwise(F.lit("Basic")))


def total_charges_amount(column: str = "total_charges") -> Column:
    """total_charges text as decimal(20,2) for reporting.

    Empty text or one space is 0; NULL and text that is not a plain decimal
    number are NULL.
    """
    col = F.col(column)
    return (F.when(col.isin("", " "), F.lit(0).cast("decimal(20,2)"))
            .when(col.rlike(PLAIN_DECIMAL_PATTERN), col.try_cast("decimal(20,2)"))
            .otherwise(F.lit(None).cast("decimal(20,2)")))


def total_charges_is_readable(column: str = "total_charges") -> Column:
    """True when total_charges can be stored as decimal(10,2): NULL, empty,
    one space, or a plain decimal number below 10^8 in size, with or without leading zeros."""
    col = F.col(column)
    integer_digits = F.length(F.regexp_replace(F.split(col, r"\.").getItem(0), r"^[+-]?0*", ""))
    return (col.isNull() | col.isin("", " ")
            | (col.rlike(PLAIN_DECIMAL_PATTERN) & (integer_digits <= MAX_INTEGER_DIGITS)))


def month_start(column: str | Column = "extract_date") -> Column:
    """First day of the date's month."""
    col = F.col(column) if isinstance(column, str) else column
    return F.trunc(col, "month")


def month_label(column: str | Column) -> Column:
    """'yyyy-MM' label of a date."""
    col = F.col(column) if isinstance(column, str) else column
    return F.date_format(col, "yyyy-MM")


def month_index(column: str | Column) -> Column:
    """Months since year 0 (12 * year + month), for calendar-month window frames."""
    col = F.col(column) if isinstance(column, str) else column
    return F.year(col) * 12 + F.month(col)
