"""Vector search and hard-negative mining against brute force, on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from breathline.llm import forest_search, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string, hash int, ids int"
NAN, INF = float("nan"), float("inf")


def as_table(spark, rows):
    """Vectors with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, v, label, 1, "x", 2, 3) for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    x = draw.standard_normal((400, 12)).astype(np.float32)
    x[50:60] = x[50]                                     # copies tie
    found = [(i, v.tolist(), int(draw.integers(4))) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [NAN] + [1.0] * 11, [INF] + [1.0] * 11, [1.0, 2.0]]
    return found + [(1000 + 50 * i, v, 1) for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None), found[7]]


def test_search_finds_what_brute_force_finds(spark, rows):
    table = as_table(spark, rows)
    queries = table.where("vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id")
    found = {}
    for r in forest_search.nearest_vectors(table, queries, k=12).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, round(r.score, 9)))
    usable = {i: np.array(v, dtype=float) for i, v, _ in rows
              if v and None not in v and np.isfinite(v).all() and any(v)}
    for query in [i for i in usable if i % 10 == 0]:
        near = sorted((-round(float(v @ usable[query]), 9), i) for i, v in usable.items()
                      if i != query and len(v) == len(usable[query]))[:12]
        assert found.pop(query, []) == [(n + 1, i, -s) for n, (s, i) in enumerate(near)]
    assert not found


def test_forest_reaches_nine_tenths_of_the_nearest():
    """Random vectors are the hardest case: their neighbours share no cluster."""
    x = np.random.default_rng(5).standard_normal((8_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    forest = forest_search.Forest(x)
    wanted = int(forest_search.SEARCHED * len(x))
    shares, read = [], []
    for vector, costs in zip(x[:60], forest.branch_costs(x[:60])):
        near = forest.candidates(costs, wanted)
        shares.append(np.isin(np.argsort(-(x @ vector))[:20], near).mean())
        read.append(len(near) / len(x))
    assert np.mean(shares) >= 0.9 and np.mean(read) < 0.6


def test_subset_sums_give_exact_products():
    draw = np.random.default_rng(1)
    anchors, others = draw.integers(-300, 300, (5, 19)), draw.integers(-2_000, 2_000, (70, 19))
    scores = hard_negatives.inner_products(hard_negatives.subset_sums(anchors),
                                           hard_negatives.bit_planes(others, 12))
    assert (scores == others @ anchors.T).all()


def test_mined_negatives_equal_brute_force(spark, rows):
    table = as_table(spark, rows)
    mined = {tuple(r) for r in hard_negatives.mine(table, table.where("vec_id % 25 = 0")).collect()}
    usable = {i: (np.floor(256 * np.array(v, dtype=float)).astype(int), label) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all()}
    expected = set()
    for anchor, (vector, label) in usable.items():
        if anchor % 25:
            continue
        ranked = sorted((-int(v @ vector), i) for i, (v, _) in usable.items()
                        if i != anchor and len(v) == len(vector))
        for s, positive in [x for x in ranked if usable[x[1]][1] == label][:5]:
            fits = [(t, i) for t, i in ranked if usable[i][1] != label and 50 * -s <= 100 * -t <= 95 * -s]
            expected |= {(anchor, positive, n + 1, i, -s, -t) for n, (t, i) in enumerate(fits[:3])}
    assert mined == expected and len(expected) > 100


def test_empty_tables_and_too_large_components(spark, rows):
    table = as_table(spark, rows)
    none = table.limit(0)
    assert forest_search.nearest_vectors(none, none.withColumnRenamed("vec_id", "query_id")).count() == 0
    assert hard_negatives.mine(none, none).count() == 0
    with pytest.raises(ValueError, match="below"):
        hard_negatives.mine(table.withColumn("embedding", F.expr("array(1e9f, 1f)")), table)
