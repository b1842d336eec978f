"""Vector searches against brute force, on vectors made up for the test."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm.hash_forest import PrefixForest, nearest
from bazaar.llm.threshold_search import SortedLists, largest_products
from bazaar.llm.vector_blocks import best, search

SCHEMA = "vec_id long, embedding array<float>, score string"


def made_up(n=600, size=16, seed=1):
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((n, size)).astype(np.float32)
    rows[::7] = rows[0]  # a vector that many share
    return [(i, [float(x) for x in v], "x") for i, v in enumerate(rows)]


def odd():
    nan, inf = float("nan"), float("inf")
    return [(20_000, None, "x"), (20_020, [], "x"), (20_040, [nan] * 16, "x"), (20_060, [inf] * 16, "x"), (20_080, [None] * 16, "x"), (None, [9.0] * 16, "x"), (20_100, [1.0], "x")]


def expected(rows, k, change):
    usable = [(i, change(np.array(v, np.float64))) for i, v, _ in rows]
    out = {}
    for i, q in usable:
        if i % 20 == 0:
            scores = sorted((-float(v @ q), j) for j, v in usable if j != i)
            out[i] = [(j, -s) for s, j in scores[:k]]
    return out


def by_query(df):
    out = defaultdict(list)
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out[r["query_id"]]) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return dict(out)


@pytest.mark.parametrize("rows", [made_up(), made_up(12)])
def test_threshold_search_is_exact(spark, rows):
    df = spark.createDataFrame(rows + odd(), SCHEMA)
    found = by_query(largest_products(df, F.col("vec_id") % 20 == 0))
    assert found == expected(rows, 20, lambda v: np.floor(64 * v))


def test_zero_vector_has_scores(spark):
    rows = [(i, [0.0, 0.001 * i], "x") for i in range(5)]
    found = by_query(largest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0))
    assert found == {0: [(1, 0), (2, 0), (3, 0), (4, 0)]}


def test_zero_query_scores_every_row():
    at, scores = SortedLists(np.ones((100, 3))).candidates(np.zeros(3), np.arange(100) == 7, 20)
    assert at.tolist() == [i for i in range(100) if i != 7] and not scores.any()


def test_lists_are_left_early():
    rng = np.random.default_rng(2)
    rows = rng.integers(-20, 20, (5000, 8)).astype(float)
    rows[:30] = 60
    at, _ = SortedLists(rows).candidates(np.full(8, 50.0), np.zeros(5000, bool), 20)
    assert len(at) < 2000


def test_small_blocks_give_the_same(spark):
    rows = [(i, v) for i, v, _ in made_up(300)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    args = df, F.col("vec_id") % 20 == 0, SortedLists, 5
    assert by_query(search(*args)) == by_query(search(*args, rows_per_block=50, queries_per_block=4))


def test_forest_finds_neighbours(spark):
    rows = made_up(4000, 48)
    df = spark.createDataFrame(rows + odd() + [(40_000, [0.0] * 48, "x")], SCHEMA)
    found, true = by_query(nearest(df, F.col("vec_id") % 20 == 0)), expected(rows, 20, lambda v: v)
    assert found.keys() == true.keys()
    recall = [sum(s >= true[q][-1][1] - 1e-9 for _, s in found[q]) / 20 for q in true]
    assert np.mean(recall) >= 0.9
    vectors = {i: np.array(v, np.float64) for i, v, _ in rows}
    assert all(math.isclose(s, vectors[q] @ vectors[j], abs_tol=1e-9) for q in list(true)[:20] for j, s in found[q])
    few = by_query(nearest(spark.createDataFrame(rows[:9], SCHEMA), F.col("vec_id") == 0))
    assert len(few[0]) == 8
    assert nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_longest_prefixes_come_first():
    rows = np.random.default_rng(4).standard_normal((3000, 24))
    forest = PrefixForest(rows, trees=20, share=0.01)
    at, scores = forest.candidates(rows[5], np.zeros(3000, bool), 1)
    assert len(at) < 1000
    assert at[best(scores, at, 1)[0]] == 5
