"""Hard negatives and nearest neighbours against brute force over made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import blocks, negatives, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, Score int"


def made_up(rows=420, size=12, spread=0.5):
    """Vectors around a few centres, among them copies, short ones and ones that can't be used."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, size))
    vectors = [(centres[i % 6] + spread * rng.standard_normal(size)).astype(np.float32).tolist() for i in range(rows)]
    for i in range(0, rows, 9):
        vectors[i] = vectors[i // 3]
    vectors[20:27] = [None, [0.0] * size, [None] + [1.0] * (size - 1), [math.nan] * size, [math.inf] * size, [1.0, 2.0], []]
    table = [(i, v, None if i % 31 == 5 else i * 7 % 4, 1) for i, v in enumerate(vectors)]
    return table + [table[3], (None, vectors[0], 1, 1)]


def usable(table, size=12):
    good = {}
    for i, v, label, _ in table:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            good[i] = np.array(v + [0.0] * (size - len(v))), label
    return good


@pytest.fixture(params=[50, 20_000])
def small_blocks(request, monkeypatch):
    for module in (negatives, neighbours):
        monkeypatch.setattr(module, "BLOCK_ROWS", request.param)
    monkeypatch.setattr(blocks, "VISITORS", 3)


def test_hard_negatives_equal_brute_force(spark, small_blocks):
    table = made_up()
    rows = {i: (np.floor(v * 256).astype(int), label) for i, (v, label) in usable(table).items() if label is not None}
    expected = []
    for a, (v, label) in rows.items():
        if a % 10:
            continue
        score = {i: int(v @ w) for i, (w, _) in rows.items() if i != a}
        first = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in first if rows[i][1] == label][:5]:
            near = [i for i in first if rows[i][1] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(near[:10], 1)]
    got = negatives.hard_negatives(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 500


def test_long_vectors_are_scored_exactly():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(-(2**29), 2**29, (4, 6)).astype(float) for _ in range(2))
    exact = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert negatives._scores(a, b, 2.0**62).tolist() == exact


def test_nearest_neighbours_equal_brute_force_when_all_cells_are_visited(spark, small_blocks, monkeypatch):
    monkeypatch.setattr(neighbours.MultiIndex, "needed_share", lambda self, sample: 1.0)
    table = made_up()
    rows = {i: v for i, (v, _) in usable(table).items() if v.any()}
    ids, all_rows = np.array(sorted(rows)), np.stack([rows[i] for i in sorted(rows)])
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert got.keys() == {i for i in rows if i % 10 == 0}
    for q, found in got.items():
        cosine = neighbours.cosines(rows[q], all_rows)
        order = [n for n in np.lexsort([ids, -cosine]) if ids[n] != q][:5]
        assert found == [(k, ids[n], cosine[n]) for k, n in enumerate(order, 1)]


def test_visited_cells_hold_most_true_neighbours(spark):
    table = made_up(4000, 16, 0.9)
    rows = {i: v for i, (v, _) in usable(table, 16).items() if v.any()}
    ids, all_rows = np.array(sorted(rows)), np.stack([rows[i] for i in sorted(rows)])
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 20 == 0).collect()}
    true = set()
    for q in (i for i in rows if i % 20 == 0):
        cosine = neighbours.cosines(rows[q], all_rows)
        true |= {(q, ids[n]) for n in [n for n in np.lexsort([ids, -cosine]) if ids[n] != q][:5]}
    assert len(found & true) >= 0.9 * len(true)


@pytest.mark.parametrize("rows", [0, 1, 2])
def test_few_vectors(spark, rows):
    df = spark.createDataFrame(made_up()[:rows], SCHEMA)
    near = neighbours.nearest(df, F.col("vec_id") >= 0)
    assert near.columns == ["query_id", "rank", "vec_id", "score"] and near.count() == (2 if rows == 2 else 0)
    assert negatives.hard_negatives(df, F.col("vec_id") >= 0).count() == 0
