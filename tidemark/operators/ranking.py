"""Exact ranking without a single-partition window.

``ntile`` or a median over the whole table needs every row's global position.
A window without ``partitionBy`` computes it in one task, which does not
survive scale. Here the rows are range-partitioned on the full sort key (the
tie-breaker included, so even a value shared by a third of the rows is spread
over many partitions), sorted within each partition, and numbered locally.
The per-partition row counts (one row per partition, a bound known up front)
give each partition's offset, which is broadcast and added to the local
number.

Range boundaries come from a sample and local numbers from the partition
order, so the numbered rows are checkpointed to the shared folder once and
both the counts and the positions read the same copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

_PART_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_positions(df: DataFrame, order_by: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based position in the total order ``order_by``) and ``_n``
    (number of rows). ``order_by`` must be a total order (end it with a unique
    key) for positions to be deterministic."""
    spark = df.sparkSession
    shared_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(partitions, *order_by)
                .sortWithinPartitions(*order_by)
                .withColumn("_rid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    numbered = (numbered
                .withColumn("_part", F.shiftright("_rid", _PART_BITS))
                .withColumn("_local", F.col("_rid").bitwiseAND((1 << _PART_BITS) - 1))
                .drop("_rid"))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_n"),
    )
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn("_pos", F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_local", "_offset"))


def tile_of(position: Column, n: Column, k: int) -> Column:
    """Tile (1..k) of a 1-based position among n rows, as ``ntile(k)``: sizes
    differ by at most one and the larger tiles come first."""
    q = (n / k).cast("long")
    r = n % k
    big = r * (q + 1)
    return F.when(position <= big, F.ceil(position / (q + 1))) \
        .otherwise(r + F.ceil((position - big) / q)).cast("int")


def tiles(df: DataFrame, k: int, order_by: list[Column], name: str = "tile") -> DataFrame:
    """Add column ``name``: the row's tile when the ordered rows are cut into k
    consecutive groups (fewer when there are fewer than k rows)."""
    positioned = global_positions(df, order_by)
    return positioned.withColumn(name, tile_of(F.col("_pos"), F.col("_n"), k)).drop("_pos", "_n")


def exact_median(df: DataFrame, value: str) -> DataFrame:
    """One row per non-empty input: ``mid_sum`` (sum of the one or two middle
    values of the non-NULL ``value``) and ``mid_count`` (1 or 2). The median
    is mid_sum / mid_count; callers round it."""
    values = df.select(F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    # The row number breaks ties, so that a very common value is spread over many tasks.
    positioned = global_positions(values.withColumn("_tie", F.monotonically_increasing_id()), [F.col("_v").asc(), F.col("_tie").asc()])
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.ceil((F.col("_n") + 1) / 2)
    middle = positioned.filter((F.col("_pos") == lower) | (F.col("_pos") == upper))
    return middle.agg(F.sum("_v").alias("mid_sum"), F.count(F.lit(1)).alias("mid_count"))


def cut_groups(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Cut the groups of ``keys``, sorted by ``order_by``, into consecutive pieces
    that fit in a task each, and add the piece's number as ``_part``.

    Windows over (``_part``, ``keys``) then see a piece at a time, so one group may
    hold any share of the rows. What a piece needs to know of the others can be
    summed up per piece and broadcast: each partition border cuts one group at most,
    so cut groups have no more than two pieces for each partition."""
    spark = df.sparkSession
    shared_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(partitions, *keys, *order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
