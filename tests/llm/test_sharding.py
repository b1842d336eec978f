"""Contiguous shards of about equal size."""

from __future__ import annotations

import random

from bazaar.llm.sharding import byte_shards

SCHEMA = "doc_id long, size long, shard string"


def shards_of(spark, rows, shards):
    out = byte_shards(spark.createDataFrame(rows, SCHEMA), "doc_id", "size", shards)
    assert out.columns == ["doc_id", "size", "shard", "slot"]
    found: dict[int, list] = {}
    for r in sorted(out.collect(), key=lambda r: (r["shard"], r["slot"])):
        found.setdefault(r["shard"], []).append(r)
    for held in found.values():
        assert [r["slot"] for r in held] == list(range(len(held)))
    return found


def test_shards_are_runs_of_ids_of_about_equal_size(spark):
    random.seed(5)
    rows = [(i, random.randint(16, 5000), "old") for i in range(3000)]
    found = shards_of(spark, random.sample(rows, len(rows)), 7)
    assert [r["doc_id"] for k in range(7) for r in found[k]] == list(range(3000))
    target = sum(r[1] for r in rows) / 7
    assert all(abs(sum(r["size"] for r in held) - target) <= 5000 for held in found.values())


def test_a_row_larger_than_a_shard_leaves_its_neighbours_empty(spark):
    found = shards_of(spark, [(1, 10, ""), (2, 1000, ""), (3, 10, "")], 10)
    assert {k: [r["doc_id"] for r in held] for k, held in found.items()} == {0: [1], 5: [2], 9: [3]}


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(None, None, None), (None, 5, None), (4, -7, None), (4, 5, None), (4, 5, None)]
    found = shards_of(spark, rows, 3)
    assert sum(map(len, found.values())) == 5
    assert [r["doc_id"] for k in sorted(found) for r in found[k]] == [None, None, 4, 4, 4]
    assert len(shards_of(spark, [(1, 0, ""), (2, None, "")], 4)) == 1
    assert shards_of(spark, [], 4) == {}
