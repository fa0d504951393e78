"""Fixed schemas, table readers and writers."""

from tidemark.sources.schemas import (
    ACQUISITION_SPEND,
    BILLING_EVENTS,
    CUSTOMER_FILE,
    KPI_TARGETS,
    TELCO_CUSTOMER_RAW,
)
from tidemark.sources.tables import (
    read_acquisition_spend,
    read_billing_events,
    read_customer_csv,
    read_customer_extracts,
    read_kpi_targets,
    read_table,
    write_table,
)

__all__ = [
    "ACQUISITION_SPEND", "BILLING_EVENTS", "CUSTOMER_FILE", "KPI_TARGETS", "TELCO_CUSTOMER_RAW",
    "read_acquisition_spend", "read_billing_events", "read_customer_csv", "read_customer_extracts",
    "read_kpi_targets", "read_table", "write_table",
]
