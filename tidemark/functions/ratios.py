"""Exact money and ratio arithmetic.

Reports round ratios and means half away from zero from the exact value. A
decimal ``avg`` or ``/`` in Spark rounds to six places first, which can move
the second decimal (100.00 / 20001 would show 0.01). These helpers keep the
numerator and denominator as whole numbers (cents, counts) and round once:
for a >= 0 and b > 0, round(a / b) = (2a + b) div 2b, with the sign applied
afterwards.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def cents(amount: Column, scale: int = 2) -> Column:
    """An exact decimal amount as a whole number of its smallest unit."""
    return (amount * F.lit(10 ** scale)).cast(_WHOLE)


def _integral_div(x: Column, y: Column) -> Column:
    """x div y for non-negative whole decimals, exact (no intermediate rounding)."""
    return ((x - x % y) / y).cast(_WHOLE)


def rounded_div(numerator: Column, denominator: Column, scale: int, precision: int = 38) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places.

    Both arguments must be whole numbers (counts, or amounts in cents via
    :func:`cents`). The result is ``decimal(precision, scale)``; NULL when the
    denominator is 0 or NULL, the numerator is NULL, or the result does not
    fit the precision.
    """
    a = numerator.cast(_WHOLE)
    b = denominator.cast(_WHOLE)
    abs_a, abs_b = F.abs(a), F.abs(b)
    q = _integral_div(abs_a * F.lit(2 * 10 ** scale) + abs_b, abs_b * F.lit(2))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1)
    value = (signed * unit).try_cast(f"decimal({precision},{scale})")
    return F.when(b.isNull() | (b == 0) | a.isNull(), F.lit(None).cast(f"decimal({precision},{scale})")).otherwise(value)


def div0(numerator: Column, denominator: Column) -> Column:
    """Unrounded double ratio that is 0 when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(F.coalesce(den, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(numerator.cast("double") / den)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; NULL values add nothing; 0 over no rows."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
