"""Small made-up staging rows for tests (invented customers, not real data)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.sources.schemas import TELCO_CUSTOMER_RAW

DEFAULTS = dict(
    customer_id="0000-AAAAA", gender="Female", senior_citizen=0, partner="No", dependents="No", tenure=5,
    phone_service="Yes", multiple_lines="No", internet_service="DSL", online_security="No", online_backup="No",
    device_protection="No", tech_support="No", streaming_tv="No", streaming_movies="No", contract="Month-to-month",
    paperless_billing="Yes", payment_method="Card", monthly_charges=Decimal("50.00"), total_charges="250.00",
    churn="No", extract_date=dt.date(2024, 1, 31), load_timestamp=dt.datetime(2024, 2, 1, 2, 0, 0),
)


def raw_row(**overrides) -> tuple:
    values = {**DEFAULTS, **overrides}
    if isinstance(values["monthly_charges"], (int, float, str)):
        values["monthly_charges"] = Decimal(str(values["monthly_charges"]))
    return tuple(values[f.name] for f in TELCO_CUSTOMER_RAW.fields)


def raw_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TELCO_CUSTOMER_RAW)


# The eight-customer extract of the warehouse fixture (made up), as CSV text.
# c1 has one space as total charges.
EIGHT_CUSTOMERS_CSV = """customer_id,gender,senior_citizen,partner,dependents,tenure,phone_service,multiple_lines,internet_service,online_security,online_backup,device_protection,tech_support,streaming_tv,streaming_movies,contract,paperless_billing,payment_method,monthly_charges,total_charges,churn
c1,Female,0,No,No,0,Yes,No,No,No,No,No,No,No,No,Month-to-month,Yes,Card,20.00, ,No
c2,Male,1,No,No,2,Yes,Yes,Fiber optic,Yes,Yes,No,No,No,No,Month-to-month,Yes,Check,70.00,140.00,Yes
c3,Female,0,Yes,No,6,No,No phone service,DSL,Yes,Yes,Yes,No,No,No,Month-to-month,No,Check,30.00,180.00,Yes
c4,Male,0,Yes,Yes,11,Yes,No,DSL,Yes,Yes,Yes,Yes,No,No,One year,No,Transfer,40.00,440.00,No
c5,Female,1,Yes,No,24,Yes,Yes,Fiber optic,Yes,Yes,Yes,Yes,Yes,No,One year,Yes,Card,80.00,1920.00,Yes
c6,Male,0,Yes,Yes,36,Yes,Yes,Fiber optic,Yes,Yes,Yes,Yes,Yes,Yes,Two year,Yes,Transfer,100.00,3600.00,No
c7,Female,0,No,Yes,47,Yes,No,DSL,No,No,No,No,No,No,Two year,No,Card,29.99,1409.53,No
c8,Male,0,No,No,72,Yes,Yes,DSL,No,No,No,Yes,Yes,Yes,Two year,No,Transfer,79.99,5759.28,Yes
"""
