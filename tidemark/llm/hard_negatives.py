"""Hard negatives by one-bit codes with exact bounds.

Every vector is rotated at random and stored as the signs of its components, with its length and its alignment: the
cosine between the rotated vector and its code. Counting common bits gives the product of a code with an anchor. By
the Cauchy-Schwarz inequality, what the code leaves out changes the score by a bounded amount, so each
candidate has an interval that surely holds its score. Only candidates whose interval reaches the best scores
so far are scored, in whole numbers. Vectors and anchors meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import cut_lineage

_PLANES = 4
_STRIP = 256
_PAIRS = 1 << 15
_BLOCK = 4096
_CODED = "vec_id long, label string, size int, vector binary, code binary, norm double, alignment double"


@cache
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for all vectors of one length."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits in words of 64."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign codes, in words of 64 bits, with the lengths and alignments of the rows of ``x``."""
    turned, norm = x @ rotation(x.shape[1]), np.linalg.norm(x, axis=1)
    return _words(turned > 0), norm, np.abs(turned).sum(axis=1) / np.sqrt(x.shape[1]) / np.maximum(norm, 1e-300)


class Anchors:
    """Rotated anchors in whole steps, as planes of bits, to be compared with codes."""

    def __init__(self, x: np.ndarray):
        turned, self.size = x @ rotation(x.shape[1]), x.shape[1]
        self.least, self.norm = turned.min(axis=1), np.linalg.norm(x, axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.least, 1e-300) / ((1 << _PLANES) - 1)
        levels = np.rint((turned - self.least[:, None]) / self.step[:, None]).astype(np.int64)
        rounded = self.least[:, None] + levels * self.step[:, None]
        self.total, self.lost = rounded.sum(axis=1), np.abs(turned - rounded).sum(axis=1) / np.sqrt(self.size)  # rounding changes the product with a code by no more
        self.planes = [_words(levels >> plane & 1 > 0) for plane in range(_PLANES)]

    def intervals(self, code: np.ndarray, norm: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the product of each anchor with each coded vector."""
        held = np.zeros((len(self.norm), len(code)), np.uint32)
        for plane, bits in enumerate(self.planes):
            for word in range(code.shape[1]):
                held += np.bitwise_count(bits[:, word, None] & code[:, word]).astype(np.uint32) << np.uint32(plane)
        ones = np.bitwise_count(code).sum(axis=1)
        along = (2 * (held * self.step[:, None] + self.least[:, None] * ones) - self.total[:, None]) / np.sqrt(self.size)
        across = np.sqrt(np.maximum((self.norm ** 2)[:, None] - np.maximum(np.abs(along) - self.lost[:, None], 0) ** 2, 0))
        reach = across * (norm * np.sqrt(np.maximum(1 - alignment ** 2, 0))) + (self.lost + 1e-9 * self.norm)[:, None] * norm + 1e-6
        middle = along * (norm * alignment)
        return middle - reach, middle + reach


def best_matches(queries: dict[str, np.ndarray], rows: dict[str, np.ndarray], count: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` best rows for each query with a score from ``low`` to ``high``: query, row and score.

    Rows have the query's label, or another one, and are never the anchor itself. Equal scores are in vec_id order.
    Queries with one anchor stand together.
    """
    ids, first, asked = np.unique(queries["vec_id"], return_index=True, return_counts=True)
    vector, label, low, high = queries["vector"][first], queries["label"][first], queries["low"].copy(), queries["high"]
    anchors, most = Anchors(vector.astype(np.float64)), np.maximum.reduceat(high, first)
    found = np.zeros((3, 0), np.int64)
    for at in range(0, len(rows["vec_id"]), _STRIP):
        part = {name: values[at:at + _STRIP] for name, values in rows.items()}
        lower, upper = anchors.intervals(part["code"], part["norm"], part["alignment"])
        possible = (upper >= np.minimum.reduceat(low, first)[:, None]) & (lower <= most[:, None])
        a, v = np.nonzero(possible & ((label[:, None] == part["label"]) == same_label) & (ids[:, None] != part["vec_id"]))
        score = np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", vector[a[i:i + _PAIRS]], part["vector"][v[i:i + _PAIRS]]) for i in range(0, len(a), _PAIRS))])
        times = asked[a]
        q = np.repeat(first[a] - np.cumsum(times) + times, times) + np.arange(times.sum())
        score, v = np.repeat(score, times), np.repeat(part["vec_id"][v], times)
        kept = (score >= low[q]) & (score <= high[q])
        found = np.concatenate([found, [q[kept], v[kept], score[kept]]], axis=1)
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        full = found[:, place == count - 1]
        low[full[0]] = full[2]  # an equal score may still have a smaller vec_id
        found = found[:, place < count]
    return found[0], found[1], found[2]


def _coded(rows: DataFrame) -> DataFrame:
    """Whole-number vectors with their codes; rows that take no part are left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = part["vector"].flatten().to_numpy().reshape(-1, size)
                code, norm, alignment = encode(x.astype(np.float64))
                packed = [pa.array([row.tobytes() for row in m], pa.binary()) for m in (x, code)]
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["label"], part["size"], *packed, pa.array(norm), pa.array(alignment)],
                                                 ["vec_id", "label", "size", "vector", "code", "norm", "alignment"])

    vector = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(usable).select("vec_id", F.col("label").cast("string").alias("label"), F.size(vector).alias("size"), F.transform(vector, lambda x: F.floor(256 * x)).alias("vector"))
    return whole.mapInArrow(run, _CODED)


def _columns(members: pa.StructArray) -> dict[str, np.ndarray]:
    out = {}
    for kind in members.type:
        values = members.field(kind.name)
        if kind.name in ("vector", "code"):
            out[kind.name] = np.frombuffer(b"".join(values.to_pylist()), np.int64 if kind.name == "vector" else np.uint64).reshape(len(values), -1)
        else:
            out[kind.name] = np.array(values.to_pylist()) if kind.name == "label" else values.to_numpy()
    return out


def _search(queries: DataFrame, rows: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The best rows for each query: ``anchor_id``, ``key``, ``row_id``, ``score`` and ``rank``.

    Both sides are put into blocks, and each block of queries meets each block of rows of the same vector length.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch["one"], batch["other"]):
                asked = _columns(one.values)
                order = np.argsort(asked["vec_id"], kind="stable")
                asked = {name: values[order] for name, values in asked.items()}
                q, row, score = best_matches(asked, _columns(other.values), count, same_label)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (asked["vec_id"][q], asked["key"][q], row, score)], ["anchor_id", "key", "row_id", "score"])

    def blocks(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        number = max(1, -(-df.count() // _BLOCK))
        place = F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")
        columns = F.struct(*[c for c in df.columns if c != "size"])
        return df.groupBy("size", place.alias(f"{name}_block")).agg(F.collect_list(columns).alias(name)), number

    (one, n), (other, _) = blocks(queries, "one"), blocks(rows, "other")
    meeting = other.withColumn("one_block", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).join(one, ["size", "one_block"])
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = meeting.repartition(tasks, "size", "one_block", "other_block").select("one", "other")
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "row_id")
    found = spread.mapInArrow(run, "anchor_id long, key long, row_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are hard but not too hard.

    ``rows`` has ``vec_id`` (unique), ``embedding`` and ``label``; ``is_anchor`` picks the anchors among them. A
    component x counts as floor(256 x), and a score is the product of two such vectors, which must fit in 64 bits.
    A negative's score is from ``least`` to ``most`` percent of the positive's. Higher scores come first, then smaller ids.
    Rows with a null label, a null or empty vector, or a null or non-finite component take no part, and vectors of different
    lengths never meet. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``; an empty table gives no rows.
    """
    coded = cut_lineage(_coded(rows))
    anchors = coded.join(rows.where(is_anchor).select("vec_id"), "vec_id", "left_semi").select("vec_id", "label", "size", "vector")
    everything = [F.lit(bound).cast("long").alias(name) for name, bound in (("key", 0), ("low", -(1 << 63)), ("high", (1 << 63) - 1))]
    near = cut_lineage(_search(anchors.select("*", *everything), coded, positives, True)
                       .select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")))
    wanted = near.select(F.col("anchor_id").alias("vec_id"), F.col("positive_score").alias("key")).distinct()
    low, high = -F.floor(-least * F.col("key") / 100), F.floor(most * F.col("key") / 100)
    hard = _search(anchors.join(wanted, "vec_id").select("vec_id", "label", "size", "vector", "key", low.alias("low"), high.alias("high")), coded, negatives, False)
    return near.join(hard.withColumnRenamed("key", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
