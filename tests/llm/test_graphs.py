"""Embedding links and connected components against direct computations."""

import numpy as np

from tidemark.llm.embedding_links import link_embeddings, neighbour_lists, unit_vectors
from tidemark.llm.shared import components


def smallest_reachable(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 80)] + [(90, 90), (95, 94), (94, 95)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    label = smallest_reachable(100, edges)
    assert found == {x: label[x] for e in edges for x in e if e[0] != e[1]}


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((400, 16))
    x[100:160] = x[100] + 0.15 * rng.standard_normal((60, 16))  # more links than a neighbour list holds
    x[200:210] = x[200]
    x[300] = 3 * x[301]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    label = smallest_reachable(400, np.argwhere(close).tolist())
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, []]
    rows = spark.createDataFrame([(i, v, 7, "x") for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, embedding array<double>, node int, unit string").repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(rows).collect()}
    assert found == {i: (int(close[i].sum()), label[i]) for i in range(400)} | {400 + i: (0, 400 + i) for i in range(len(odd))}
    assert link_embeddings(rows.where("false")).count() == 0


def test_links_between_groups_that_fill_their_own_lists(spark):
    rng = np.random.default_rng(1)
    centres = np.eye(32)[0] + np.array([[0.0], [0.4]]) * np.eye(32)[1]
    x = np.repeat(centres, 25, axis=0) + 0.012 * rng.standard_normal((50, 32))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T
    assert close[:25, :25].min() > 0.98 and 0.9 < close[:25, 25:].min() and close[:25, 25:].max() < close[:25, :25].min()
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    assert {tuple(r) for r in link_embeddings(rows).select("vec_id", "n_links", "component_id").collect()} == {(i, 49, 0) for i in range(50)}


def test_few_links_among_many_vectors_are_found(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((6000, 64))
    x[:60] = x[60:120] + 0.44 * rng.standard_normal((60, 64))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    want = set(map(tuple, np.argwhere(close).tolist()))
    assert len(want) > 40
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    vectors = unit_vectors(rows).withColumnRenamed("vec_id", "node")
    for passes in (0, 8):
        found = neighbour_lists(vectors, 0.9, passes=passes).where("cosine >= 0.9")
        assert {(r.a, r.b) for r in found.collect()} == want
