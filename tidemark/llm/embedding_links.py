"""Near-duplicate embeddings by NN-descent.

Each vector keeps a list of its nearest neighbours. The first lists come from sorting all vectors by the
signs of random projections and comparing each with those next to it. Then the neighbours of a
vector, and the vectors that have it as a neighbour, are compared with each other, since neighbours of
a neighbour are likely neighbours; this repeats until the lists gain hardly any links. Random vectors are
compared with all others to audit the links found, and more passes follow while too many are missing.

A list that holds nothing but links may be too short, also to connect a group with the next. A link that
neither of its vectors lists has two such lists, so the members of all components with full lists are
compared with each other, in blocks; pairs of blocks too far apart to hold a link are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import components, cut_lineage

_PROJECTIONS = 63
_NEXT = 64
_BLOCK = 512
_SPHERES = 2048
_AUDITED = 1024
_LEAST_SEEN = 500
_EDGE = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("cosine", pa.float64())])


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors stored as bytes, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x) for x in (a, b, cosine)], schema=_EDGE)


def unit_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``, the vector in double precision at length 1, as bytes.

    ``unit`` is null for vectors that are null, empty, zero or have a null or non-finite component.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch["embedding"]:
                values = np.array(vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else [], np.float64)
                largest = np.abs(values).max() if len(values) else 0.0
                usable = np.isfinite(largest) and largest > 0
                scaled = values / largest if usable else values
                out.append((scaled / np.linalg.norm(scaled) + 0.0).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(out, pa.binary())], ["vec_id", "unit"])

    return rows.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(run, "vec_id long, unit binary")


def _top(edges: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest neighbours of each vector."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= size).drop("n")


def _first_lists(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """Neighbours among the vectors next to each other in the order of random projection signs."""

    def signs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["unit"]) if batch.num_rows else np.zeros((0, 1))
            planes = np.random.default_rng(seed).standard_normal((x.shape[1], _PROJECTIONS))
            code = (x @ planes > 0) @ (1 << np.arange(_PROJECTIONS, dtype=np.int64)[::-1])
            yield pa.RecordBatch.from_arrays([batch["node"], batch["unit"], pa.array(code)], ["node", "unit", "code"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _NEXT):
                part = batch.slice(max(0, at - _NEXT // 2), _NEXT + _NEXT // 2)  # overlaps the one before
                node, x = part["node"].to_numpy(), _matrix(part["unit"])
                cosine = x @ x.T
                np.fill_diagonal(cosine, -2)
                near = np.argsort(-cosine, axis=1)[:, :min(size, len(node) - 1)]
                yield _edges(np.repeat(node, near.shape[1]), node[near].ravel(), np.take_along_axis(cosine, near, 1).ravel())

    coded = vectors.mapInArrow(signs, "node long, unit binary, code long")
    return coded.repartitionByRange("code", "node").sortWithinPartitions("code", "node").mapInArrow(compare, "a long, b long, cosine double")


def _descend(lists: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """One pass over neighbours of neighbours; returns the pairs that are new or known, with their cosine.

    Each vector brings together its own list and as many of those that list it, nearest first.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group in batch["members"]:
                node, x = group.values.field("node").to_numpy(), _matrix(group.values.field("unit"))
                if len(node) > 1:
                    cosine = x @ x.T
                    np.fill_diagonal(cosine, -2)
                    near = np.argsort(-cosine, axis=1)[:, :3]
                    found.append((np.repeat(node, near.shape[1]), node[near].ravel(), np.take_along_axis(cosine, near, 1).ravel()))
            if found:
                yield _edges(*(np.concatenate(x) for x in zip(*found)))

    turned = lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")
    around = lists.unionByName(_top(turned, size)).select(F.col("a").alias("center"), F.col("b").alias("node")).distinct()
    groups = around.join(vectors, "node").groupBy("center").agg(F.collect_list(F.struct("node", "unit")).alias("members"))
    return groups.select("members").mapInArrow(run, "a long, b long, cosine double")


def _nearest_links(vectors: DataFrame, part: int, parts: int, least: float, size: int) -> DataFrame:
    """The ``size`` nearest links of the vectors in one of ``parts`` random parts, by comparing them with all vectors."""
    chosen = vectors.where(F.pmod(F.xxhash64("node", F.lit(parts)), F.lit(parts)) == part).toPandas()
    ids, queries = chosen["node"].to_numpy(np.int64), b"".join(chosen["unit"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if len(ids) else 0, _BLOCK):
                piece = batch.slice(at, _BLOCK)
                node, cosine = piece["node"].to_numpy(), np.frombuffer(queries, np.float64).reshape(len(ids), -1) @ _matrix(piece["unit"]).T
                cosine[ids[:, None] == node] = -2
                linked = np.nonzero((cosine >= least).any(axis=1))[0]
                near = np.argsort(-cosine[linked], axis=1)[:, :size]
                q, v = np.repeat(linked, near.shape[1]), near.ravel()
                close = cosine[q, v] >= least
                yield _edges(ids[q[close]], node[v[close]], cosine[q, v][close])

    return cut_lineage(_top(vectors.mapInArrow(run, "a long, b long, cosine double"), size))


def neighbour_lists(vectors: DataFrame, least: float, size: int = 16, passes: int = 8, recall: float = 0.98) -> DataFrame:
    """The ``size`` nearest neighbours found for each vector: ``a``, ``b`` and ``cosine``.

    The lists hold at least the share ``recall`` of the links that belong there, judged by parts of the vectors
    that are compared with all others until enough links were seen. If ``passes`` do not reach it, all
    vectors are compared.
    """
    parts, part = -(-vectors.count() // _AUDITED), 0
    lists, held = cut_lineage(_top(_first_lists(vectors, size, 1).unionByName(_first_lists(vectors, size, 2)), size)), 0
    for n in range(passes):
        lists = cut_lineage(_top(lists.unionByName(_descend(lists, vectors, size)), size))
        before, held = held, lists.where(F.col("cosine") >= least).count()
        if (held - before) * 1000 <= held:
            true, found, audited = 0, 0, lists
            while part < parts and true < _LEAST_SEEN:
                links = _nearest_links(vectors, part, parts, least, size)
                own = lists.where(F.col("cosine") >= least).join(links.select("a").distinct(), "a", "left_semi")
                true, found, part = true + links.count(), found + own.count(), part + 1
                audited = audited.unionByName(links)
            lists = cut_lineage(_top(audited, size))
            if part == parts or found >= recall * true:
                return lists
        lists = cut_lineage(_top(lists.unionByName(_first_lists(vectors, size, n + 3)), size))
    for rest in range(part, parts):
        lists = lists.unionByName(_nearest_links(vectors, rest, parts, least, size))
    return cut_lineage(_top(lists, size))


def _all_pairs(packs: DataFrame, count: int) -> DataFrame:
    """Each of ``count`` packs, numbered from 0 in ``pack``, beside each: ``one`` and ``other``."""
    left = packs.select(F.col("members").alias("one"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("pack"))
    return left.join(packs.select("pack", F.col("members").alias("other")), "pack").select("one", "other")


def _near_blocks(blocks: DataFrame, least: float) -> DataFrame:
    """The pairs of blocks that can hold a link, as ``one`` and ``other``.

    Linked vectors are at most sqrt(2 - 2 least) apart, so the centres of their blocks are no further apart than
    that and both radii.
    """

    def spheres(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                x = _matrix(members.values.field("unit"))
                centre = x.mean(axis=0)
                found.append((centre.tobytes(), float(np.linalg.norm(x - centre, axis=1).max())))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([c for c, _ in found], pa.binary()), pa.array([r for _, r in found], pa.float64())], ["id", "centre", "radius"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch["one"], batch["other"]):
                a, b = one.values, other.values
                x, y = _matrix(a.field("centre")), _matrix(b.field("centre"))
                apart = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T
                reach = np.sqrt(max(0.0, 2 - 2 * least)) + a.field("radius").to_numpy()[:, None] + b.field("radius").to_numpy()
                i, j = np.nonzero(apart <= reach * reach + 1e-9)
                yield pa.RecordBatch.from_arrays([a.field("id").take(pa.array(i)), b.field("id").take(pa.array(j))], ["one", "other"])

    found = cut_lineage(blocks.select("id", "members").mapInArrow(spheres, "id long, centre binary, radius double"))
    count = max(1, -(-found.count() // _SPHERES))
    packs = found.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("pack")).agg(F.collect_list(F.struct("id", "centre", "radius")).alias("members"))
    return _all_pairs(packs, count).mapInArrow(meet, "one long, other long")


def _member_links(members: DataFrame, least: float) -> DataFrame:
    """Count the links among all ``members``, within and across components.

    ``members`` has component, node, unit and copies. Returns ``node``, its ``component``, the component ``other``
    and the number of ``links`` to it. A block has about ``_BLOCK`` members of one component.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (one, other) in enumerate(zip(batch["one_members"], batch["other_members"])):
                a, b = one.values, other.values
                node = a.field("node").to_numpy()
                close = _matrix(a.field("unit")) @ _matrix(b.field("unit")).T >= least
                close &= node[:, None] != b.field("node").to_numpy()
                links = close @ b.field("copies").to_numpy()
                component, beside = (np.full(len(node), batch[name][i].as_py()) for name in ("component", "other"))
                yield pa.RecordBatch.from_arrays([pa.array(x[links > 0]) for x in (node, component, beside, links)], ["node", "component", "other", "links"])

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    dealt = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    blocks = cut_lineage(dealt.groupBy("component", "block").agg(F.min("node").alias("id"), F.collect_list(F.struct("node", "unit", "copies")).alias("members")))
    left = blocks.select(F.col("id").alias("one"), "component", F.col("members").alias("one_members"))
    right = blocks.select(F.col("id").alias("other"), F.col("component").alias("beside"), F.col("members").alias("other_members"))
    pairs = _near_blocks(blocks, least).join(left, "one").join(right, "other").select("component", F.col("beside").alias("other"), "one_members", "other_members")
    return cut_lineage(pairs.mapInArrow(run, "node long, component long, other long, links long").groupBy("node", "component", "other").agg(F.sum("links").alias("links")))


def link_embeddings(rows: DataFrame, least: float = 0.9, size: int = 16) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group them by links.

    ``rows`` has ``vec_id`` (unique) and ``embedding``; vectors must have one length. Returns per vector
    ``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id`` (the smallest vec_id reachable).
    Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing. Equal
    vectors are searched once and counted as often as they occur. An empty table gives an empty result.
    """
    units = cut_lineage(unit_vectors(rows))
    distinct = cut_lineage(units.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    vectors = distinct.select("node", "unit")
    links = cut_lineage(neighbour_lists(vectors, least, size).where(F.col("cosine") >= least))
    grouped = components(links.select("a", "b"))
    full = links.groupBy("a").count().where(F.col("count") >= size).select(F.col("a").alias("node"))
    saturated = grouped.join(full, "node", "left_semi").select("component").distinct()
    members = cut_lineage(grouped.join(saturated, "component", "left_semi").join(distinct, "node").select("component", "node", "unit", "copies"))
    # A pair may stand in one of the two lists only.
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    listed = (both.join(members.select(F.col("node").alias("a")), "a", "left_anti").join(distinct.select(F.col("node").alias("b"), "copies"), "b")
              .groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("links")))
    within = _member_links(members, least)
    counted = listed.unionByName(within.groupBy("node").agg(F.sum("links").alias("links")))
    # Links that full lists had no room for can join components.
    joined = components(within.select(F.col("component").alias("a"), F.col("other").alias("b")).distinct()).select(F.col("node").alias("part"), F.col("component").alias("whole"))
    grouped = grouped.join(joined, grouped["component"] == joined["part"], "left").select("node", F.coalesce("whole", "component").alias("component"))
    classes = cut_lineage(distinct.join(grouped, "node", "left").join(counted, "node", "left").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    return units.join(classes, "unit", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
