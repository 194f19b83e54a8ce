"""Hard-negative mining against a plain comparison of all rows."""

import numpy as np
import pytest

from spotframe.llm import hard_negatives
from spotframe.llm.cover_tree import CoverTree

SCHEMA = "vec_id long, embedding array<double>, label int, note string"


def brute(rows, anchors, n_positives=5, n_negatives=10):
    rows = [(i, np.floor(2 * np.array(v)), label) for i, v, label, _ in rows if v is not None and label is not None and None not in v and np.isfinite(v).all() and len(v) == 3]
    out = []
    for anchor, query, own in (row for row in rows if row[0] in anchors):
        scored = sorted((-int(v @ query), i, label) for i, v, label in rows if i != anchor)
        for p_score, positive, _ in [s for s in scored if s[2] == own][:n_positives]:
            fits = [s for s in scored if s[2] != own and -30 * p_score <= -100 * s[0] <= -90 * p_score][:n_negatives]
            out += [(anchor, positive, rank, i, -p_score, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("slice_values, sample_values", [(1 << 22, 1 << 18), (150, 60)])
def test_negatives_match_a_plain_comparison(spark, slice_values, sample_values):
    rng = np.random.default_rng(5)
    made = np.floor(rng.normal(0, 8, (400, 3)) + 20 * rng.integers(-1, 2, (400, 1)))
    rows = [(i, [float(x) / 2 + 0.2 for x in v], int(rng.integers(0, 3)), "made up") for i, v in enumerate(made)]
    # Made-up odd rows: nulls, other lengths, values that are not finite, a zero vector and many equal ones.
    odd = [None, [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 0.0, 0.0], [1.0, 2.0], [], [0.0, 0.0, 0.0]]
    rows += [(1000 + i, v, 1, "odd") for i, v in enumerate(odd)] + [(2000, [3.0, 3.0, 3.0], None, "odd")]
    rows += [(3000 + i, [9.0, 9.0, 9.0], i % 3, "equal") for i in range(300)]
    table = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("note", "score")
    anchors = {i for i, *_ in rows if i % 25 == 0}
    found = hard_negatives.mine_hard_negatives(
        table, table.where("vec_id % 25 = 0"), scale=2, n_regions=6, slice_values=slice_values, sample_values=sample_values, anchor_rows=20
    )
    assert sorted(map(tuple, found.collect())) == brute(rows, anchors)


def test_few_or_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
    alone = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 2, "")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(alone, alone).count() == 0


def test_the_tree_finds_the_best_points_of_every_window():
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(0, 4, (3000, 4)) + 30 * rng.integers(-2, 3, (3000, 1)))
    norm = np.sqrt((points**2).sum(axis=1)).max()
    tree = CoverTree(points, norm, leaf=20, fanout=4)
    assert sorted(tree.order) == list(range(3000)) and len(tree.spans) > 100
    ids, allowed = tree.order, tree.order % 3 > 0
    for query in points[::300]:
        scores = points @ query
        low, high = np.array([-np.inf, 0.0, scores.max() / 2]), np.array([np.inf, scores.max() / 3, scores.max() / 1.5])
        found = tree.search(query, allowed, ids, low.copy(), high, np.full(3, -np.inf), 7)
        for a, b, (names, best) in zip(low, high, found):
            fits = [i for i in np.lexsort((np.arange(3000), -scores)) if i % 3 and a <= scores[i] <= b][:7]
            assert names.tolist() == fits and best.tolist() == scores[fits].tolist()
