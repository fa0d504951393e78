"""Structured Streaming jobs over the extract and billing feeds."""

from tidemark.streaming.billing_streams import (
    approx_billed_customers_daily_stream,
    billed_revenue_stream,
)
from tidemark.streaming.extract_ingest import ingest_extract_stream

__all__ = ["approx_billed_customers_daily_stream", "billed_revenue_stream", "ingest_extract_stream"]
