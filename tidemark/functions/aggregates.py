"""Aggregate expressions with exact rounding, for use inside ``agg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.ratios import cents, rounded_div


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_mean(value: str | Column, precision: int = 14) -> Column:
    """Mean of the non-NULL amounts, rounded to cents half away from zero."""
    v = _col(value)
    return rounded_div(cents(F.sum(v)), F.count(v) * 100, 2, precision)


def number_mean(value: str | Column, scale: int = 1, precision: int = 10) -> Column:
    """Mean of non-NULL whole numbers rounded half away from zero."""
    v = _col(value)
    return rounded_div(F.sum(v), F.count(v), scale, precision)


def count_where(condition: Column) -> Column:
    """Rows meeting the condition (NULL counts as not met)."""
    return F.count(F.when(condition, F.lit(1)))


def pct(part: Column, whole: Column, scale: int = 2, precision: int = 10) -> Column:
    """100 * part / whole for whole-number part and whole, rounded; NULL on 0."""
    return rounded_div(part * 100, whole, scale, precision)


def money_pct(part: Column, whole: Column, scale: int = 2, precision: int = 10) -> Column:
    """100 * part / whole for two amounts, rounded; NULL when whole is 0 or NULL."""
    return rounded_div(cents(part) * 100, cents(whole), scale, precision)
