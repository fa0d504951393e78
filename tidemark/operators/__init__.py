"""Reusable DataFrame operators."""

from tidemark.operators.history import (
    cohort_rows,
    latest_customers,
    month_rows,
    unique_events,
)
from tidemark.operators.ranking import exact_median, global_positions, tiles

__all__ = [
    "cohort_rows", "latest_customers", "month_rows", "unique_events",
    "exact_median", "global_positions", "tiles",
]
