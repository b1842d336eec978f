"""Approximate search for the largest inner products with a forest of hash prefixes.

In each tree a row has a long string of bits, the sides of random planes it lies on, and the strings
are sorted. A query finds the rows that share its longest prefix. All trees then climb together to
shorter prefixes until enough rows have come up, and these are scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.vector_blocks import products, search, usable

BITS = 32


class PrefixForest:
    """Sorted arrays of bit strings, one for each tree.

    ``share`` is the part of all rows to come up for a query, counting a row once for each tree that
    brings it. Vectors without any structure need about half for nine of ten true neighbours.
    """

    def __init__(self, rows: np.ndarray, trees: int = 50, share: float = 0.6, seed: int = 7):
        self.rows, self.share = rows, share
        # Inner products order rows as angles do once a further component gives all the same length.
        lengths = np.einsum("ij,ij->i", rows, rows)
        planes = np.random.default_rng(seed).standard_normal((rows.shape[1] + 1, trees * BITS)).astype(np.float32)
        level = np.column_stack([rows, np.sqrt(np.maximum(lengths.max() - lengths, 0))]).astype(np.float32)
        self.planes = planes
        codes = np.concatenate([self._codes(level[i : i + 2048]) for i in range(0, len(level), 2048)])
        self.order = np.argsort(codes, axis=0).T.astype(np.int32).ravel()
        self.tree = np.arange(trees) << BITS
        self.codes = (np.sort(codes, axis=0) + self.tree).T.ravel()  # tree after tree

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        sides = (vectors @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return np.packbits(sides, axis=2).view(">u4")[:, :, 0].astype(np.int64)

    def candidates(self, query: np.ndarray, skip: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the longest shared prefixes, level by level over all trees, until enough are found."""
        own = self._codes(np.append(query, 0).astype(np.float32)[None])[0]
        wanted = self.share * len(self.rows)
        length, longer = 0, BITS  # the longest length that brings enough rows is from one to the other
        while length < longer:
            middle = (length + longer + 1) // 2
            starts, ends = self._ranges(own, middle)
            enough = (ends - starts).sum() >= wanted
            length, longer = (middle, longer) if enough else (length, middle - 1)
        while True:
            found = np.zeros(len(self.rows), bool)
            for start, end in zip(*self._ranges(own, length)):
                found[self.order[start:end]] = True
            at = np.flatnonzero(found & ~skip)
            if at.size >= k or not length:
                return at, products(self.rows, at, query)
            length -= 1

    def _ranges(self, own: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """From and to where each tree's strings share ``length`` bits with the query's."""
        tail = (1 << (BITS - length)) - 1
        first = self.tree + (own & ~tail)
        return np.searchsorted(self.codes, first), np.searchsorted(self.codes, first + tail, side="right")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) over ``vectors`` (vec_id, embedding).

    For each query the ``k`` rows of the largest inner product among those found, equal ones by smaller
    ``vec_id``; all rows if there are fewer. Null and zero vectors and those with a null or non-finite
    component take no part. See ``search`` in ``vector_blocks``.
    """
    vector = F.col("embedding")
    own = vectors.where(usable(vector) & F.exists(vector, lambda x: x != 0)).select("vec_id", vector.alias("vector"))
    return search(own, is_query, PrefixForest, k)
