"""Approximate aggregates for dashboards at scale.

Distinct counts use HyperLogLog sketches and quantiles the Greenwald-Khanna
sketch of ``percentile_approx``: both are merged from fixed-size per-partition
sketches, so no global sort or exact distinct shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import is_exactly, total_charges_amount

# log2 of the HyperLogLog bucket count: 2^14 buckets, about 0.8% relative
# standard error, keeps estimates well inside a 5% error.
HLL_LG_K = 14
# Rank error of percentile_approx is at most n / accuracy: 0.01% of n here.
QUANTILE_ACCURACY = 10000
QUINTILE_CUTS = (0.2, 0.4, 0.6, 0.8)


def approx_active_customers_monthly(raw: DataFrame) -> DataFrame:
    """Estimated distinct customer_id per extract month, straight from the
    staged rows (repeated rows do not change a distinct count). Uses a
    DataSketches HyperLogLog sketch of 2^14 buckets (about 0.8% relative
    error), which is compact to merge across partitions."""
    sketch = F.hll_sketch_agg("customer_id", HLL_LG_K)
    return (raw.groupBy(F.trunc("extract_date", "month").alias("month_start"))
            .agg(F.hll_sketch_estimate(sketch).alias("approx_customers")))


APPROX_ACTIVE_CUSTOMERS_MONTHLY_EXACT_SQL = """
SELECT CAST(date_trunc('month', extract_date) AS DATE) AS month_start, count(DISTINCT customer_id) AS approx_customers
FROM telco_customer_raw GROUP BY 1 ORDER BY 1
"""


def approx_ltv_median(customers: DataFrame) -> DataFrame:
    """Quartiles of historical LTV (total charges) of churned customers, from
    a quantile sketch, and the exact count of customers with a known LTV."""
    ltv = (customers.filter(is_exactly("churn", "Yes"))
           .select(total_charges_amount().alias("ltv")).filter(F.col("ltv").isNotNull()))
    q = F.percentile_approx("ltv", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return ltv.agg(F.count(F.lit(1)).alias("churned_customers"), q.alias("q")).select(
        "churned_customers", *[F.col("q")[i].try_cast("decimal(10,2)").alias(name)
                               for i, name in enumerate(("ltv_p25", "ltv_median", "ltv_p75"))])


def approx_revenue_quintile_cuts(customers: DataFrame) -> DataFrame:
    """Charge thresholds at the 20/40/60/80% ranks of active customers with a
    known charge, from a quantile sketch."""
    active = customers.filter(is_exactly("churn", "No") & F.col("monthly_charges").isNotNull())
    cuts = active.agg(F.count(F.lit(1)).alias("customers"),
                      F.percentile_approx("monthly_charges", list(QUINTILE_CUTS), QUANTILE_ACCURACY).alias("cuts"))
    probs = F.array(*[F.lit(p) for p in QUINTILE_CUTS])
    return cuts.select(F.explode(F.arrays_zip(probs.alias("quantile"), F.col("cuts").alias("cut_charge"))).alias("z"),
                       "customers").select(
        F.col("z.quantile").alias("quantile"), F.col("z.cut_charge").alias("cut_charge"), "customers")
