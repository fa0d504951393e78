"""Declared schemas. Inputs are read under these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


_MONEY = DecimalType(10, 2)

# The 21 columns of the customer file, in file order.
CUSTOMER_FILE = _fields([
    ("customer_id", StringType()),
    ("gender", StringType()),
    ("senior_citizen", IntegerType()),
    ("partner", StringType()),
    ("dependents", StringType()),
    ("tenure", IntegerType()),
    ("phone_service", StringType()),
    ("multiple_lines", StringType()),
    ("internet_service", StringType()),
    ("online_security", StringType()),
    ("online_backup", StringType()),
    ("device_protection", StringType()),
    ("tech_support", StringType()),
    ("streaming_tv", StringType()),
    ("streaming_movies", StringType()),
    ("contract", StringType()),
    ("paperless_billing", StringType()),
    ("payment_method", StringType()),
    ("monthly_charges", _MONEY),
    ("total_charges", StringType()),
    ("churn", StringType()),
])

# Monthly extracts as staged: the customer file plus the extract date and load time.
TELCO_CUSTOMER_RAW = StructType(CUSTOMER_FILE.fields + [
    StructField("extract_date", DateType(), True),
    StructField("load_timestamp", TimestampNTZType(), True),
])

PLAN = StructType([
    StructField("contract_type", StringType(), True),
    StructField("internet_service", StringType(), True),
    StructField("addons", ArrayType(StringType(), True), True),
    StructField("monthly_charges", _MONEY, True),
])

BILLING_EVENTS = _fields([
    ("event_id", LongType()),
    ("customer_id", StringType()),
    ("line_ref", StringType()),
    ("event_type", StringType()),
    ("event_time", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("billing_month", DateType()),
    ("amount", _MONEY),
    ("currency", StringType()),
    ("plan", PLAN),
    ("memo", StringType()),
])

INVOICE_DUE_DATES = _fields([
    ("event_id", LongType()),
    ("due_date", DateType()),
    ("set_at", TimestampNTZType()),
])

CUSTOMER_ACQUISITION = _fields([
    ("customer_id", StringType()),
    ("channel", StringType()),
    ("acquired_on", DateType()),
])

ACQUISITION_SPEND = _fields([
    ("spend_month", DateType()),
    ("channel", StringType()),
    ("spend", DecimalType(12, 2)),
    ("leads", IntegerType()),
])

KPI_TARGETS = _fields([
    ("target_month", DateType()),
    ("metric", StringType()),
    ("contract_type", StringType()),
    ("target_value", DoubleType()),
    ("set_at", TimestampNTZType()),
])

# Declared text lengths of the customer file, in characters.
TEXT_LIMITS = {
    "customer_id": 20,
    "gender": 10,
    "partner": 3,
    "dependents": 3,
    "phone_service": 3,
    "multiple_lines": 50,
    "internet_service": 50,
    "online_security": 50,
    "online_backup": 50,
    "device_protection": 50,
    "tech_support": 50,
    "streaming_tv": 50,
    "streaming_movies": 50,
    "contract": 50,
    "paperless_billing": 3,
    "payment_method": 50,
    "total_charges": 20,
    "churn": 3,
}

# Warehouse tables by namespace, with their declared columns.
WAREHOUSE_TABLES = {
    "staging": {
        "telco_customer_raw": """
            customer_id string, gender string, senior_citizen int, partner string, dependents string, tenure int,
            phone_service string, multiple_lines string, internet_service string, online_security string,
            online_backup string, device_protection string, tech_support string, streaming_tv string,
            streaming_movies string, contract string, paperless_billing string, payment_method string,
            monthly_charges decimal(10,2), total_charges string, churn string, load_timestamp timestamp_ntz,
            extract_date date""",
    },
    "analytics": {
        "dim_date": """
            date_key int, full_date date, year int, quarter int, month int, month_name string, week_of_year int,
            day_of_month int, day_of_week int, day_name string, is_weekend boolean, fiscal_year int,
            fiscal_quarter int""",
        "dim_customer": """
            customer_key bigint, customer_id string, gender string, is_senior_citizen boolean, has_partner boolean,
            has_dependents boolean""",
        "dim_service": """
            service_key bigint, customer_id string, has_phone_service boolean, phone_service_type string,
            internet_service_type string, has_online_security boolean, has_online_backup boolean,
            has_device_protection boolean, has_tech_support boolean, has_streaming_tv boolean,
            has_streaming_movies boolean, total_addon_services int, service_bundle_tier string""",
        "dim_contract": """
            contract_key bigint, customer_id string, contract_type string, paperless_billing boolean,
            payment_method string""",
        "fact_subscription": """
            subscription_key bigint, customer_key bigint, service_key bigint, contract_key bigint, customer_id string,
            subscription_start_date date, subscription_end_date date, tenure_months int, is_active boolean,
            churned boolean, monthly_charges decimal(10,2), total_charges decimal(10,2), cohort_month date,
            cohort_year_month string""",
        "fact_subscription_monthly_snapshot": """
            snapshot_key bigint, snapshot_month_key int, customer_key bigint, service_key bigint, contract_key bigint,
            customer_id string, is_active boolean, months_since_start int, monthly_charges decimal(10,2),
            cohort_month date, cohort_age_months int, is_new_customer boolean, is_churn_month boolean,
            snapshot_date date""",
    },
}

# Warehouse tables written in one folder per value of a column.
PARTITION_COLUMNS = {"telco_customer_raw": "extract_date", "fact_subscription_monthly_snapshot": "snapshot_date"}
