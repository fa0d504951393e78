"""Mix documents of several sources to target sizes, without sorting them.

Each document has a fixed hash. Taking all documents of a source under a hash threshold takes a
random share that is the same in every run, and a larger budget only adds documents. The threshold for
a budget comes from a histogram: sizes are summed by source and hash bucket, a running total finds
the bucket where the budget is reached, and only that boundary bucket is divided again. What is
left of the budget is offered once more to the remaining documents that still fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
_LEVEL_BITS = 15
_LEVELS = 2
#: Up to so many sources, their thresholds are sent to every task instead of dealing documents out by source.
_SENT_SOURCES = 100_000


def with_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words between white space (null text: 0)."""
    return cut_lineage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))


def targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Share ``total`` times all sizes among the sources by weight.

    Sources in code point order, null last, take the ``weights`` in turn. No source gets more than
    ``most`` times its own size; what is over goes to the others by weight. Returns ``source``,
    ``source_size`` and ``target``. A source whose cap is reached first has the smallest size for its weight,
    so one pass over the sources in that order finds the common level.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = per_source.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = F.lit(total) * F.sum("source_size").over(Window.partitionBy())
    level = (budget - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    cap = F.col("source_size") * F.lit(most)
    leveled = weighted.withColumn("level", level).withColumn("capped", cap <= F.col("level") * F.col("weight"))
    common = F.min(F.when(~F.col("capped"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return leveled.withColumn("common", common).select("source", "source_size", F.when(F.col("capped"), cap).otherwise(F.col("common") * F.col("weight")).alias("target"))


def _thresholds(candidates: DataFrame, budgets: DataFrame, few: bool) -> DataFrame:
    """For each source, the largest threshold under which the candidates' sizes stay within the budget.

    ``candidates`` has source, place and size; ``budgets`` has source and budget, and ``few`` says that its
    rows may be sent to every task. Returns ``s`` (the source), ``under`` (places below it are taken) and
    ``used``; a source without candidates has no row.
    """
    found = budgets.select(F.col("source").alias("s"), "budget", F.lit(0).cast("long").alias("under"), F.lit(0).cast("long").alias("used"))
    state = ["s", "budget", "under", "used"]
    for level in range(_LEVELS):
        finer = F.shiftright("place", _LEVEL_BITS * (_LEVELS - level - 1))
        boundary = candidates.join(F.broadcast(found) if few else found, candidates["source"].eqNullSafe(found["s"])).where(F.shiftright("place", _LEVEL_BITS * (_LEVELS - level)) == F.col("under"))
        sums = boundary.groupBy(*state, finer.alias("bucket")).agg(F.sum("size").alias("size"))
        running = sums.withColumn("upto", F.col("used") + F.sum("size").over(Window.partitionBy(*state).orderBy("bucket")))
        fits = F.col("upto") <= F.col("budget")
        after = F.shiftleft(F.col("under") + 1, _LEVEL_BITS)
        found = running.groupBy(*state).agg(F.min(F.when(~fits, F.col("bucket"))).alias("over"), F.max(F.when(fits, F.col("upto"))).alias("upto")).select(
            "s", "budget", F.coalesce("over", after).alias("under"), F.coalesce("upto", "used").alias("used"))
        if level == 0:  # a source whose candidates all fit has no boundary to divide
            found = cut_lineage(found)
            whole = found.where(F.col("under") == 1 << _LEVEL_BITS).select("s", F.lit(1 << _LEVELS * _LEVEL_BITS).cast("long").alias("under"), "used")
    return found.select("s", "under", "used").unionByName(whole)


def mix(sizes: DataFrame, wanted: DataFrame, rounds: int = 3, seed: int = 0) -> DataFrame:
    """Choose how often each document is taken so that every source comes near its target.

    ``sizes`` has doc_id, source and size; ``wanted`` has source, source_size and target (see ``targets``).
    Documents are taken whole: as often as the target holds the whole source, and once more for
    documents under the source's hash threshold. Returns ``doc_id``, ``size``, ``source_size``, ``target`` and
    ``copies``. Null is a source of its own; documents of a source without any word are taken once. Rows
    with the same doc_id share their fate. An empty table gives an empty result.
    """
    placed = sizes.withColumn("place", F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - _LEVELS * _LEVEL_BITS))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("long")
    plan = cut_lineage(wanted.withColumn("whole", whole).withColumn("budget", F.floor(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
                       .withColumn("chosen", F.array().cast("array<struct<most:bigint,under:bigint>>")))
    chosen = F.exists("chosen", lambda c: (F.col("size") <= c["most"]) & (F.col("place") < c["under"]))
    few = plan.count() <= _SENT_SOURCES
    for _ in range(rounds):
        left = plan.select(F.col("source").alias("s"), "budget", "chosen")
        rest = placed.join(F.broadcast(left) if few else left, placed["source"].eqNullSafe(left["s"])).where((F.col("budget") > 0) & (F.col("size") <= F.col("budget")) & ~chosen).select("source", "place", "size")
        found = _thresholds(rest, plan.select("source", "budget"), few)
        plan = cut_lineage(plan.join(found, plan["source"].eqNullSafe(found["s"]), "left").select(
            "source", "source_size", "target", "whole", (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"),
            F.concat("chosen", F.array(F.struct(F.col("budget").alias("most"), F.coalesce("under", F.lit(0)).alias("under")))).alias("chosen")))
    plan = plan.withColumnRenamed("source", "s")
    return placed.join(F.broadcast(plan) if few else plan, placed["source"].eqNullSafe(plan["s"])).select("doc_id", "size", "source_size", "target", (F.col("whole") + chosen.cast("long")).alias("copies"))
