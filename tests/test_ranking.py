"""Distributed tiles and median against plain pandas on small made-up inputs
with ties and NULLs."""

import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators.ranking import exact_median, global_positions, tiles


def _ntile(n, k):
    q, r = divmod(n, k)
    out = []
    for t in range(1, k + 1):
        out += [t] * (q + 1 if t <= r else q)
    return out[:n]


@pytest.mark.parametrize("n,k", [(7, 5), (0, 5), (3, 10), (101, 10), (1000, 7)])
def test_tiles_match_ntile(spark, n, k):
    rng = random.Random(n)
    rows = [(f"c{i:05d}", None if rng.random() < 0.1 else Decimal(rng.choice([10, 20, 20, 30, 45]))) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, v decimal(10,2)")
    got = tiles(df, k, [F.col("v").desc_nulls_first(), F.col("customer_id").asc()], "t").toPandas()
    pdf = pd.DataFrame(rows, columns=["customer_id", "v"])
    pdf["null_first"] = pdf["v"].isna()
    pdf["neg"] = pdf["v"].map(lambda x: -x if x is not None and not pd.isna(x) else Decimal(0))
    pdf = pdf.sort_values(["null_first", "neg", "customer_id"], ascending=[False, True, True])
    pdf["want"] = _ntile(len(pdf), k)
    merged = got.merge(pdf[["customer_id", "want"]], on="customer_id")
    assert len(merged) == n
    assert (merged["t"] == merged["want"]).all()


def test_positions_are_a_permutation(spark):
    df = spark.range(5000).select((F.col("id") % 13).alias("v"), F.col("id").alias("k"))
    pos = global_positions(df, [F.col("v"), F.col("k")], partitions=6).select("_pos", "_n").toPandas()
    assert sorted(pos["_pos"]) == list(range(1, 5001))
    assert set(pos["_n"]) == {5000}


def test_skewed_value_spreads_over_partitions(spark):
    # one value held by most rows: the range partitioning still splits it on the tie-breaker
    df = spark.range(20000).select(F.when(F.col("id") % 10 < 8, F.lit(5)).otherwise(F.col("id")).alias("v"),
                                   F.col("id").alias("k"))
    sizes = (df.repartitionByRange(8, "v", "k").groupBy(F.spark_partition_id().alias("p")).count()
             .toPandas()["count"])
    assert sizes.max() < 20000 * 0.5


@pytest.mark.parametrize("values", [[Decimal("1.00"), Decimal("1.01")], [Decimal("3.00")],
                                    [Decimal(x) for x in (5, 1, 4, 1, 3)], []])
def test_exact_median(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v decimal(10,2)")
    row = exact_median(df, "v").collect()[0]
    if not values:
        assert row["mid_count"] == 0
        return
    s = sorted(values)
    n = len(s)
    want = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert row["mid_sum"] / row["mid_count"] == want
