"""Exact search for the largest inner products by Fagin's threshold algorithm.

Each block of rows has a sorted list for every dimension. A query reads all lists from the end its
sign prefers and scores each new row in full. No unseen row can beat the sum of the values the lists
have come to, so reading stops once that bound is below the k-th best score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.vector_blocks import products, search, usable

FIRST, FASTER = 32, 8


class SortedLists:
    """Rows of whole numbers, and for each dimension their places by falling value."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.falling = np.ascontiguousarray(np.argsort(-rows, axis=0, kind="stable").T)

    def candidates(self, query: np.ndarray, skip: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """All rows seen until the bound falls below the ``k``-th best score."""
        n, used = len(self.rows), np.flatnonzero(query)
        weights, falling, up = query[used], self.falling[used], query[used] > 0
        unseen, scores = ~skip, np.full(n, -np.inf)
        read, depth = 0, FIRST
        while True:
            depth = min(depth, n)
            if 0 < (depth - read) * used.size < unseen.sum():
                new = np.zeros(n, bool)
                new[falling[up, read:depth]] = True
                new[falling[~up, n - depth : n - read]] = True
                at = np.flatnonzero(new & unseen)
            else:  # fewer rows are left than the next stretch of the lists has entries
                at = np.flatnonzero(unseen)
            unseen[at] = False
            scores[at] = products(self.rows, at, query)
            last = np.where(up, falling[:, depth - 1], falling[:, n - depth])
            bound = weights @ self.rows[last, used]
            kth = np.partition(scores, n - k)[n - k] if n > k else -np.inf
            if not unseen.any() or bound < kth:
                found = np.flatnonzero(scores > -np.inf)
                return found, scores[found]
            read, depth = depth, depth * FASTER


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score) over ``vectors`` (vec_id, embedding), components times ``scale``
    rounded down to whole numbers.

    The ``k`` largest inner products for each query, equal ones by smaller ``vec_id``; all if there are
    fewer. Vectors that are null or hold a null or non-finite component take no part. See ``search``.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    own = vectors.where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    return search(own, is_query, SortedLists, k).withColumn("score", F.col("score").cast("long"))
