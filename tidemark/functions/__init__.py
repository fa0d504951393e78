"""Column expressions shared by the reports."""

from tidemark.functions.columns import (
    ADDON_COLUMNS,
    addon_count,
    bundle_tier,
    is_exactly,
    month_label,
    month_start,
    total_charges_amount,
    total_charges_is_readable,
)
from tidemark.functions.ratios import cents, div0, rounded_div, sum_if

__all__ = [
    "ADDON_COLUMNS", "addon_count", "bundle_tier", "is_exactly", "month_label", "month_start",
    "total_charges_amount", "total_charges_is_readable", "cents", "div0", "rounded_div", "sum_if",
]
