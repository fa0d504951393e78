"""Helpers of the corpus operators: lineage cuts, bounded Arrow slices, connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds about ``most_bytes`` in each; one long text stays whole."""
    for batch in batches:
        begin, held = 0, 0
        for i, n in enumerate(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)):
            if held and held + n > most_bytes:
                yield batch.slice(begin, i - begin)
                begin, held = i, 0
            held += int(n)
        if begin < batch.num_rows:
            yield batch.slice(begin)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``. Returns one row per node that has an edge:
    ``node`` and ``component``, the smallest node reachable. Each pass spreads the smallest
    label over the edges and also jumps to the label of the label, so that long chains take a
    logarithmic number of passes. An empty input gives an empty result.
    """
    pairs = cut_lineage(
        edges.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        .select("e.a", "e.b").distinct())
    labels = cut_lineage(pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                         .select("node", F.least("node", "near").alias("component"), F.lit(True).alias("moved")))
    while not labels.where("moved").isEmpty():
        old = labels.select("node", "component")
        spread = pairs.join(old, pairs["a"] == old["node"]).select(F.col("b").alias("node"), "component")
        up = old.select(F.col("node").alias("parent"), F.col("component").alias("higher"))
        jumped = old.join(up, old["component"] == up["parent"]).select("node", F.col("higher").alias("component"))
        before = old.withColumn("before", F.col("component"))
        found = before.unionByName(spread.unionByName(jumped), allowMissingColumns=True)
        labels = cut_lineage(found.groupBy("node").agg(F.min("component").alias("component"), F.max("before").alias("before"))
                             .select("node", "component", (F.col("component") < F.col("before")).alias("moved")))
    return labels.select("node", "component")
