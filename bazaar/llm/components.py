"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored


def flatten(parents: DataFrame) -> DataFrame:
    """(node, root) from (node, root) where a root may itself have one, halving all paths each time."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        joined = stored(parents.join(above, "root", "left"), "paths")
        if joined.where("above is not null").isEmpty():
            return parents
        parents = joined.select("node", F.coalesce("above", "root").alias("root"))


def relabelled(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Distinct links (a, b), a < b, between the roots of the given nodes, where they differ."""
    for end in ("a", "b"):
        links = links.join(roots.select(F.col("node").alias(end), "root"), end, "left").withColumn(
            end, F.coalesce("root", end)
        ).drop("root")
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't the root of its component.

    Every node hooks onto its smallest smaller neighbour. What links are left between the trees that
    come of it is solved the same way, with trees as nodes. All steps are joins of stored tables.
    """
    hooks = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    roots = flatten(stored(hooks.groupBy("node").agg(F.min("root").alias("root")), "hooks"))
    rest = stored(relabelled(links, roots), "links")
    if rest.isEmpty():
        return roots
    upper = components(rest)
    moved = roots.join(upper.select(F.col("node").alias("root"), F.col("root").alias("above")), "root", "left")
    return stored(moved.select("node", F.coalesce("above", "root").alias("root")).unionByName(upper), "roots")
