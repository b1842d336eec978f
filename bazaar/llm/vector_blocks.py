"""Search a table of vectors for the best matches of many queries, block by block.

Rows and queries are dealt by hash over the blocks of a grid. Each task holds one block of rows and
one of queries, builds its index over the rows, and returns every query's best matches there. The
best of all blocks follow from these. Blocks keep their size as the tables grow.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Index(Protocol):
    """Built from a matrix of rows. Finds the places and scores of rows that hold the ``k`` best for a
    query, or may do, without those to ``skip``.
    """

    def candidates(self, query: np.ndarray, skip: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]: ...


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first; equal scores go to the smaller id."""
    if scores.size > k:
        kth = np.partition(scores, scores.size - k)[scores.size - k]
        among = np.flatnonzero(scores >= kth)
    else:
        among = np.arange(scores.size)
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def products(rows: np.ndarray, at: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products with the rows at some places. Taking many rows out costs more than scoring all."""
    return (rows @ query)[at] if 8 * at.size > len(rows) else rows[at] @ query


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _match(build: Callable[[np.ndarray], Index], k: int):
    def match(rows: pa.Table, queries: pa.Table) -> pa.Table:
        """The best rows of one block for each query of one block."""
        found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        if len(rows) and len(queries):
            ids, index = rows["vec_id"].to_numpy(), build(_matrix(rows["vector"]))
            keys, own = queries["key"].to_pylist(), queries["vec_id"].to_pylist()
            for key, query_id, query in zip(keys, own, _matrix(queries["vector"])):
                at, scores = index.candidates(query, ids == query_id, k)
                top = best(scores, ids[at], k)
                found.append((np.full(top.size, key), np.full(top.size, query_id), ids[at[top]], scores[top]))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["key", "query_id", "vec_id", "score"])

    return match


def search(
    vectors: DataFrame,
    is_query: Column,
    build: Callable[[np.ndarray], Index],
    k: int,
    rows_per_block: int = 1 << 14,
    queries_per_block: int = 1 << 12,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows of ``vectors`` (vec_id, vector) for each query.

    Queries are the rows where ``is_query`` holds. A row is no match for a query with its own
    ``vec_id``. Rows without an id take no part, nor do vectors of another length than most. A
    repeated query is answered once; a repeated row counts each time.
    """
    length = vectors.select(F.mode(F.size("vector"))).first()[0] or 1
    rows = vectors.where((F.size("vector") == length) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.xxhash64("vec_id", "vector").alias("key"))
    queries = rows.where(is_query).dropDuplicates(["key"])
    row_blocks = max(1, -(-rows.count() // rows_per_block))
    query_blocks = max(1, -(-queries.count() // queries_per_block))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own kind, against every block of the other."""
        block = F.pmod(F.xxhash64("key", F.monotonically_increasing_id()), F.lit(blocks)).cast("int").alias(own)
        own_columns = [F.col(c).alias(c) for c in df.columns]  # apart from the other side's, which has the same source
        return df.select(*own_columns, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    grid = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("row_block", "query_block")
    against = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy("row_block", "query_block")
    found = grid.cogroup(against).applyInArrow(_match(build, k), "key long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
