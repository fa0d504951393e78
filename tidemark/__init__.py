"""tidemark: subscription analytics on Spark.

Turns monthly customer extracts and a billing event feed into recurring-revenue,
churn, cohort, lifetime-value and retention reports, dashboard measures, data
quality checks and a star-schema warehouse. Every operator is a function from
DataFrames to a DataFrame built from Spark's own operators, so the same code
runs on a laptop and on a cluster.

Layout:
    sources/    fixed schemas, table readers and writers
    functions/  column expressions shared by the reports (flags, tiers, money
                parsing, exact rounding)
    operators/  reusable DataFrame operators (deduplicated views, distributed
                ranking and quantiles)
    plans/      the reports, measures, checks and warehouse builds
    streaming/  Structured Streaming jobs over the extract and billing feeds
    jobs        one entry point per report: (spark, tables_dir) -> DataFrame
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
