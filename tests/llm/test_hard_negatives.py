"""Hard negatives against a search over all pairs."""

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives


def test_intervals_hold_every_score():
    rng = np.random.default_rng(3)
    for size in (1, 5, 64, 100):
        x = np.floor(256 * rng.standard_normal((80, size)))
        x[7] = 0
        lower, upper = hard_negatives.Anchors(x[:20]).intervals(*hard_negatives.encode(x))
        exact = x[:20] @ x.T
        assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper - lower).mean() < np.outer(np.linalg.norm(x[:20], axis=1), np.linalg.norm(x, axis=1)).mean() * 1.5


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_BLOCK", 60)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((4, 16))
    x = centres[rng.integers(0, 4, 300)] + 0.5 * rng.standard_normal((300, 16))
    x[20:30] = x[20]
    labels = [None if i % 41 == 0 else int(i % 4) for i in range(300)]
    vectors = [*x.tolist(), None, [], [None] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.5], [0.0] * 16]
    rows = list(zip(range(len(vectors)), vectors, labels + [1] * 8, ["x"] * len(vectors)))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, size string").repartition(3)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, label, _ in rows if label is not None and v and None not in v and np.isfinite(v).all()}
    label = {i: own for i, _, own, _ in rows}
    want = set()
    for anchor in (i for i in whole if i % 5 == 0):
        ranked = sorted((-int(whole[anchor] @ v), i) for i, v in whole.items() if i != anchor and len(v) == len(whole[anchor]))
        for near, positive in [r for r in ranked if label[r[1]] == label[anchor]][:5]:
            hard = [(i, -s) for s, i in ranked if label[i] != label[anchor] and -50 * near <= -100 * s <= -95 * near][:3]
            want |= {(anchor, positive, n + 1, i, -near, s) for n, (i, s) in enumerate(hard)}
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 300
    assert hard_negatives.mine_negatives(table.where("false"), F.col("vec_id") % 5 == 0).count() == 0
