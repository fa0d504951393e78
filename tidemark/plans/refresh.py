"""Writing jobs: warehouse refresh, history snapshot, state merge.

Every function here writes below a folder the caller owns and passes in, and
returns what it wrote, read back from storage (which also cuts the lineage of
the long build). Tables are written by full overwrite; the monthly snapshot is
partitioned by month so that one month can be rebuilt alone with dynamic
partition overwrite.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.aggregates import count_where
from tidemark.operators.history import month_rows
from tidemark.plans import billing, history, load_reports, warehouse
from tidemark.plans.quality import conflicting_versions
from tidemark.sources.schemas import PARTITION_COLUMNS, WAREHOUSE_TABLES
from tidemark.sources.tables import complete_tables, write_table
from tidemark.streaming.event_store import changed_events, read_events


class LoadError(RuntimeError):
    """A load or refresh found data it must not publish."""


def _fail_if_any(df: DataFrame, message: str) -> None:
    if df.limit(1).count() > 0:
        sample = [r.asDict() for r in df.limit(5).collect()]
        raise LoadError(f"{message}: {sample}")


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.select(F.lit(label).alias("check"), F.to_json(F.struct(*df.columns)).alias("detail"))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def orphan_keys(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Non-NULL fact keys with no row in the dimension."""
    dim_key = dim_key or key
    parents = dim.select(F.col(dim_key).alias(key)).distinct()
    return fact.select(key).filter(F.col(key).isNotNull()).distinct().join(parents, key, "left_anti")


def stage_extract(spark: SparkSession, raw: DataFrame, target: str, as_of: str = warehouse.AS_OF) -> DataFrame:
    """Load one extract into ``target``/staging (partitioned by extract date,
    so reloading an extract replaces only that extract) with its rejected
    rows in ``target``/quarantine. Fails when one key has different rows
    loaded at the same time. Returns the staged rows of the extract."""
    day = F.lit(as_of).cast("date")
    _fail_if_any(conflicting_versions(raw.filter(F.col("extract_date") == day)),
                 "conflicting versions loaded at the same time")
    accepted, rejected = warehouse.load_customer_extract(raw, as_of)
    # The extract's own partitions are replaced even when nothing was accepted or rejected.
    write_table(accepted.drop("extract_date"), f"{target}/staging/telco_customer_raw/extract_date={as_of}")
    write_table(rejected.drop("extract_date"), f"{target}/staging/quarantine/extract_date={as_of}")
    staged = spark.read.parquet(f"{target}/staging/telco_customer_raw/extract_date={as_of}").withColumn("extract_date", day)
    return staged.select(*warehouse.STAGING_COLUMNS)


OWNER = "tidemark.warehouse"


def check_table_names(spark: SparkSession) -> None:
    """Fail if the session catalog holds a table under a warehouse name that no refresh has registered."""
    for namespace, tables in WAREHOUSE_TABLES.items():
        for table in tables:
            name = f"{namespace}.{table}"
            if spark.catalog.tableExists(name) and OWNER not in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
                raise LoadError(f"{name} exists and was not made by a warehouse refresh")


def register_tables(spark: SparkSession, target: str) -> None:
    """Make the tables under ``target`` queryable by name in the session
    catalog, as ``staging.<table>`` and ``analytics.<table>``, with their
    declared columns. The catalog entries point at the written files;
    registering again repoints them and never removes data. Tables of the same
    name that were made by something else are left alone: see
    :func:`check_table_names`."""
    check_table_names(spark)
    for namespace, tables in WAREHOUSE_TABLES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{target}/{namespace}'")
        for table, columns in tables.items():
            name, partition = f"{namespace}.{table}", PARTITION_COLUMNS.get(table)
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {f'PARTITIONED BY ({partition})' if partition else ''} "
                      f"LOCATION '{target}/{namespace}/{table}' TBLPROPERTIES ('{OWNER}' = '{target}')")
            if partition:
                spark.sql(f"MSCK REPAIR TABLE {name}")


def live_version(spark: SparkSession, target: str) -> str | None:
    """The folder of the last version published under ``target``, None before the first."""
    published = complete_tables(spark, f"{target}/v*/published")
    return published[-1].removesuffix("/published") if published else None


def read_warehouse(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The live warehouse tables under ``target``, by name."""
    target = live_version(spark, target)
    return {table: spark.read.parquet(f"{target}/{namespace}/{table}")
            for namespace, tables in WAREHOUSE_TABLES.items() for table in tables}


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    write_table(df, path, partition_by)
    back = spark.read.parquet(path)
    return back.select(*df.columns)


def next_version(spark: SparkSession, target: str) -> str:
    """Where the next version goes. Whatever a failed build left there is replaced."""
    live = live_version(spark, target)
    return f"{target}/v{int(live.rpartition('/v')[2]) + 1 if live else 1:08d}"


def refresh_warehouse(spark: SparkSession, raw: DataFrame, target: str, as_of: str = warehouse.AS_OF,
                      register: bool = False, reports: bool = False, window_end: str = warehouse.WINDOW_END) -> DataFrame:
    """Full refresh of the star schema from the extract of ``as_of``, in
    dependency order: staging, calendar, the three dimensions, the
    subscription fact and the monthly snapshot up to the month ``window_end``.
    Returns the row counts of dim_customer and both facts.

    The tables are written as a new version beside the live one. Repeated keys
    or orphan foreign keys fail the refresh; only after these checks do readers
    (:func:`read_warehouse`) see the new version, all tables at once. A failed
    or broken-off refresh leaves the live version as it is. With ``register``
    the tables are also named in the session catalog (:func:`register_tables`);
    with ``reports`` the post-load reports of
    :mod:`tidemark.plans.load_reports` are written beside them."""
    if register:
        check_table_names(spark)
    version = next_version(spark, target)
    staged = stage_extract(spark, raw, version, as_of)
    extract = write_and_read(spark, warehouse.numbered(staged.withColumn("extract_date", F.lit(as_of).cast("date"))), f"{version}/staging/numbered")
    tables = f"{version}/analytics"
    calendar = write_and_read(spark, warehouse.dim_date(spark), f"{tables}/dim_date")
    customers = write_and_read(spark, warehouse.dim_customer(extract), f"{tables}/dim_customer")
    services = write_and_read(spark, warehouse.dim_service(extract), f"{tables}/dim_service")
    contracts = write_and_read(spark, warehouse.dim_contract(extract), f"{tables}/dim_contract")
    subs_df, quarantined = warehouse.fact_subscription(extract, as_of)
    write_table(quarantined, f"{version}/staging/fact_quarantine")
    subs = write_and_read(spark, subs_df, f"{tables}/fact_subscription")
    snap = write_and_read(spark, warehouse.monthly_snapshot(subs, window_end=window_end),
                          f"{tables}/fact_subscription_monthly_snapshot", ["snapshot_date"])
    checks = []
    for name, df, keys in (("dim_date", calendar, ["date_key"]), ("dim_customer", customers, ["customer_key"]),
                           ("dim_customer", customers, ["customer_id"]), ("dim_service", services, ["service_key"]),
                           ("dim_contract", contracts, ["contract_key"]), ("fact_subscription", subs, ["subscription_key"]),
                           ("fact_subscription_monthly_snapshot", snap, ["snapshot_key"]),
                           ("fact_subscription_monthly_snapshot", snap, ["customer_id", "snapshot_date"])):
        checks.append(_labelled(repeated_keys(df, keys), f"repeated {keys} in {name}"))
    for fact_name, fact in (("fact_subscription", subs), ("fact_subscription_monthly_snapshot", snap)):
        for key, dim in (("customer_key", customers), ("service_key", services), ("contract_key", contracts)):
            checks.append(_labelled(orphan_keys(fact, dim, key), f"orphan {key} in {fact_name}"))
    checks.append(_labelled(orphan_keys(snap, calendar, "snapshot_month_key", "date_key"), "orphan snapshot_month_key"))
    if reports:
        write_load_reports(version, {
            "calendar_range": load_reports.calendar_range(calendar),
            "customer_count": load_reports.customer_count(customers),
            "tier_mix": load_reports.tier_mix(services),
            "contract_mix": load_reports.contract_mix(contracts),
            "subscription_totals": load_reports.subscription_totals(subs),
            "cohort_sizes": load_reports.cohort_sizes(subs),
            "date_range": load_reports.date_range(subs),
            "snapshot_coverage": load_reports.snapshot_coverage(snap),
            "snapshot_months": load_reports.snapshot_months(snap),
            "snapshot_duplicates": load_reports.snapshot_duplicates(snap),
        })
    # All constraint checks run as one job.
    violations = checks[0]
    for c in checks[1:]:
        violations = violations.unionByName(c)
    _fail_if_any(violations, "warehouse constraints broken")
    counts = row_counts({"dim_customer": customers, "fact_subscription": subs,
                         "fact_subscription_monthly_snapshot": snap})
    counts = write_and_read(spark, counts, f"{version}/published")  # from here on the version is live
    if register:
        register_tables(spark, version)
    return counts


# The tables whose versions are compared, with what tells a row apart.
COMPARED = {"dim_customer": ["customer_id"], "dim_service": ["customer_id"], "dim_contract": ["customer_id"],
            "fact_subscription": ["customer_id"], "fact_subscription_monthly_snapshot": ["customer_id", "snapshot_date"]}


def compare_versions(live: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Per table, how many rows a new warehouse version adds, removes, changes
    and leaves as they are. Surrogate keys don't count as changes; NULL equals
    NULL."""
    parts = None
    for name, keys in COMPARED.items():
        values = [c for c in new[name].columns if c not in keys and not c.endswith("_key")]
        sides = [df[name].select(*keys, F.struct(*values).alias(side)) for df, side in ((live, "old"), (new, "new"))]
        both = sides[0].join(sides[1], keys, "full")
        old, now = F.col("old"), F.col("new")
        one = both.agg(count_where(old.isNull()).alias("added"), count_where(now.isNull()).alias("removed"),
                       count_where(old.isNotNull() & now.isNotNull() & (old != now)).alias("changed"),
                       count_where(old.isNotNull() & now.isNotNull() & (old == now)).alias("unchanged"))
        one = one.select(F.lit(name).alias("table_name"), "*")
        parts = one if parts is None else parts.unionByName(one)
    return parts


def publish_extract(spark: SparkSession, raw: DataFrame, target: str, as_of: str) -> DataFrame:
    """Refresh the warehouse under ``target`` to the extract of ``as_of``, with
    snapshots up to its month, and report what changed (everything is added
    the first time)."""
    before = read_warehouse(spark, target) if live_version(spark, target) else None
    refresh_warehouse(spark, raw, target, as_of, window_end=f"{as_of[:7]}-01")
    now = read_warehouse(spark, target)
    return compare_versions(before or {name: df.limit(0) for name, df in now.items()}, now)


def write_load_reports(target: str, reports: dict[str, DataFrame]) -> None:
    """Write each small post-load report as a table under ``target``/reports."""
    for name, df in reports.items():
        write_table(df.coalesce(1), f"{target}/reports/{name}")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and its row count."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("table_name"), "count")
        out = one if out is None else out.unionByName(one)
    return out


def write_history_snapshot(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the snapshot built from the whole extract history, partitioned
    by snapshot month, after checking it is unique on customer and month."""
    snap = history.snapshot_from_history(month_rows(raw))
    written = write_and_read(spark, snap, path, ["snapshot_date"])
    _fail_if_any(repeated_keys(written, ["customer_id", "snapshot_date"]), "repeated customer and month in snapshot")
    return written


def refresh_snapshot_month(spark: SparkSession, raw: DataFrame, path: str, month: str) -> DataFrame:
    """Rebuild one month of a snapshot written by :func:`write_history_snapshot`
    from the staged rows of that month only. Only that month's partition is
    replaced; the others are not touched. Returns the month's rows."""
    rows = month_rows(history.month_slice(raw, month))
    snap = history.snapshot_from_history(rows)
    write_table(snap, path, ["snapshot_date"], only_touched_partitions=True)
    first = F.lit(f"{month}-01").cast("date")
    return spark.read.parquet(path).filter(F.col("snapshot_date") == first).select(*snap.columns)


def stored_table(spark: SparkSession, path: str) -> tuple[DataFrame | None, str]:
    """The last complete version of a table that is stored in versions below
    ``path`` (None before the first), and where to write the next one."""
    versions = complete_tables(spark, f"{path}/v*")
    number = int(versions[-1].rpartition("/v")[2]) + 1 if versions else 1
    return spark.read.parquet(versions[-1]) if versions else None, f"{path}/v{number:08d}"


def merge_attribute_history(spark: SparkSession, path: str, rows: DataFrame, replaced: Sequence[dt.date] = ()) -> DataFrame:
    """Merge extract rows into the attribute versions stored below ``path``
    (see :func:`history.merge_attribute_versions`) and return all versions."""
    stored, target = stored_table(spark, path)
    write_table(history.merge_attribute_versions(stored, rows, replaced), target)
    return spark.read.parquet(target).select(*history.VERSION_COLUMNS)


def merge_extracts(spark: SparkSession, state_path: str, log_path: str, raw: DataFrame,
                   state: DataFrame | None = None) -> DataFrame:
    """Merge staged extracts into the customer state table at ``state_path``
    and add the merged extracts (date and latest load time) to the log at
    ``log_path``, so a restart can tell what was merged. Merging is
    idempotent and order-free (see :func:`history.merge_into_state`).

    Each merge starts from the stored state, or from ``state`` when given, and
    writes a new version beside it. A merge that breaks off leaves the last
    complete version in place."""
    stored, path = stored_table(spark, state_path)
    state = stored if state is None else state
    if state is None:
        merged = history.customer_state(raw)
    else:
        merged = history.merge_into_state(state, raw)
    written = write_and_read(spark, merged, path)
    log = raw.groupBy("extract_date").agg(F.max("load_timestamp").alias("last_load_timestamp"))
    write_table(log, log_path, mode="append")
    return written


def apply_billing_events(spark: SparkSession, target: str, events: DataFrame) -> DataFrame:
    """Bring the account balances stored below ``target`` up to date with newly
    delivered events and return them all.

    Each event counts once, by its first delivery. New events are added to the
    stored sums; an account is summed anew only when an earlier delivery of an
    event counted before turns up. After a run that broke off, apply the same
    events again; others may be added to them."""
    balances, path = stored_table(spark, f"{target}/balances")
    columns = events.select("event_id", "received_at", "customer_id", "event_type", "event_time", "billing_month", "amount")
    changes = changed_events(spark, columns, int(path.rpartition("/v")[2]), f"{target}/events")
    updated = billing.customer_balance(changes.where("sign = 1"))
    if balances is not None:
        sums = ("invoiced", "paid", "credited", "balance")
        added = balances.unionByName(updated).groupBy("customer_id").agg(
            *[F.sum(c).cast("decimal(22,2)").alias(c) for c in sums], *[F.max(c).alias(c) for c in ("last_payment_time", "last_event_time")])
        corrected = changes.where("sign = -1").select("customer_id").distinct()
        anew = billing.customer_balance(read_events(spark, f"{target}/events").join(corrected, "customer_id", "left_semi"))
        updated = added.join(corrected, "customer_id", "left_anti").unionByName(anew)
    return write_and_read(spark, updated, path)
