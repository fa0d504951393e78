"""Readers and writers for the input tables and the warehouse.

Inputs are Parquet tables named ``<name>.parquet`` inside one folder. Each is
read under its declared schema, so a file with a different layout fails fast
instead of being silently reinterpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.schemas import (
    ACQUISITION_SPEND,
    BILLING_EVENTS,
    CUSTOMER_ACQUISITION,
    CUSTOMER_FILE,
    INVOICE_DUE_DATES,
    KPI_TARGETS,
    TELCO_CUSTOMER_RAW,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source(tables_dir: str, name: str) -> str:
    """File pattern a stream reads: the table's file and any later files that
    land beside it as ``<name>*.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, under ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_customer_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged monthly customer extracts (``telco_customer_raw``)."""
    return read_table(spark, tables_dir, "telco_customer_raw", TELCO_CUSTOMER_RAW)


def read_billing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billing event feed (``billing_events``)."""
    return read_table(spark, tables_dir, "billing_events", BILLING_EVENTS)


def read_acquisition_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing spend per month and channel (``acquisition_spend``)."""
    return read_table(spark, tables_dir, "acquisition_spend", ACQUISITION_SPEND)


def read_invoice_due_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Due dates of invoices, a row each time one was set (``invoice_due_dates``)."""
    return read_table(spark, tables_dir, "invoice_due_dates", INVOICE_DUE_DATES)


def read_customer_acquisition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel that won each new customer (``customer_acquisition``)."""
    return read_table(spark, tables_dir, "customer_acquisition", CUSTOMER_ACQUISITION)


def read_kpi_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly KPI targets (``kpi_targets``)."""
    return read_table(spark, tables_dir, "kpi_targets", KPI_TARGETS)


# The CSV reader turns both an unquoted empty field and a quoted "" into NULL
# by default. A quoted empty field is read as this marker first and then
# turned into empty text.
_QUOTED_EMPTY = "\u0001"


def read_customer_csv(spark: SparkSession, path: str, extract_date: str | None = None) -> DataFrame:
    """Load customer files (CSV with a header, the 21 columns in file order).

    Columns are taken by position under the fixed schema and a malformed line
    fails the load. ``total_charges`` stays text. An unquoted empty field is
    NULL; a quoted empty field ("") stays empty text, as the customer file
    uses it for "nothing billed yet". The load time is stamped on every row,
    and ``extract_date`` is set when given.
    """
    df = (spark.read.schema(CUSTOMER_FILE)
          .option("header", "true")
          .option("mode", "FAILFAST")
          .option("enforceSchema", "true")
          .option("emptyValue", _QUOTED_EMPTY)
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    text = {f.name for f in CUSTOMER_FILE.fields if f.dataType.typeName() == "string"}
    cols = [F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if c in text else F.col(c)
            for c in df.columns]
    extract = F.lit(extract_date).cast("date") if extract_date else F.lit(None).cast("date")
    return df.select(*cols, extract.alias("extract_date"), F.localtimestamp().alias("load_timestamp"))


def complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold a completely written table, in name order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(f.getPath().getParent()) for f in found or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", only_touched_partitions: bool = False) -> None:
    """Write a Parquet table. A partitioned overwrite replaces the whole table,
    or with ``only_touched_partitions`` only the partitions present in ``df``
    (dynamic partition overwrite); the mode is set on this write, whatever
    the session default.

    ``path`` must be a folder the caller owns: in overwrite mode its current
    contents (or the touched partitions) are replaced.
    """
    if partition_by:
        # Let adaptive execution size the write tasks: small partitions are
        # coalesced into few files, a large one is split over several tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        writer = writer.option("partitionOverwriteMode", "dynamic" if only_touched_partitions else "static")
    writer.parquet(path)
