"""Near-duplicate documents by weighted MinHash, banding and exact verification.

Equal texts count once, by their hash. Texts that share a band key are candidates. Those that share
buckets with the most others stand at the heart of their group, as the text has that all copies were
made from. Each text is first held against the most central one it meets, and then against that of
each of its buckets, so a group of thousands of copies costs a few pairs a text. Only buckets whose
texts are still in different groups are searched in full, for pairs between the groups. One bit of
each MinHash slot rules out most pairs that are far apart; all others are verified on whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.components import components
from bazaar.llm.shingles import banding, fingerprints, most_different, similarities
from bazaar.llm.storage import stored


PRINT = T.StructType(
    [T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("low", T.LongType()), T.StructField("high", T.LongType())]
)
ROUNDING = 1e-9


def _print(text: str, similarity: float) -> Column:
    bands, rows = banding(similarity)

    @F.arrow_udf(PRINT)
    def of(texts: pa.Array) -> pa.Array:
        return fingerprints(texts, bands, rows)

    return of(text)


@F.arrow_udf(T.DoubleType())
def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    both = pa.concat_arrays([left, right]).dictionary_encode()  # many pairs share a text
    at = both.indices.to_numpy()
    return pa.array(similarities(both.dictionary, at[: len(left)], at[len(left) :]))


def _root(roots: DataFrame, column: str) -> DataFrame:
    return roots.select(F.col("node").alias(column), F.col("root").alias(f"{column}_root"))


class _Texts:
    """The candidate texts, one row each, and the links found between them so far."""

    def __init__(self, texts: DataFrame, similarity: float):
        self.texts, self.similarity = texts, similarity
        self.links: DataFrame | None = None
        self.roots: DataFrame | None = None

    def verify(self, pairs: DataFrame) -> None:
        """Add the pairs (a, b) that are similar enough as links, and find the groups anew."""
        a = self.texts.select(F.col("node").alias("a"), F.col("text").alias("a_text"))
        b = self.texts.select(F.col("node").alias("b"), F.col("text").alias("b_text"))
        near = pairs.join(a, "a").join(b, "b").withColumn("similarity", _similarity("a_text", "b_text"))
        self.add(near.where(F.col("similarity") >= self.similarity - ROUNDING).select("a", "b"))

    def add(self, links: DataFrame) -> None:
        found = stored(links, "near-pairs")
        self.links = found if self.links is None else self.links.unionByName(found)
        self.roots = components(self.links)

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs whose texts are in different groups."""
        for end in ("a", "b"):
            pairs = pairs.join(_root(self.roots, end), end, "left")
        return pairs.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")


def _close(a: str, b: str, most: int) -> Column:
    """Whether two prints differ in at most so many bits."""
    differ = [F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high")]
    return differ[0] + differ[1] <= most


def _meetings(prints: DataFrame) -> DataFrame:
    """(bucket, node, bits, rank) for the texts that share a bucket with another one.

    ``rank`` is higher for texts whose buckets hold more texts, and differs between texts.
    """
    member = prints.select("node", F.struct("print.low", "print.high").alias("bits"), F.explode("print.bands").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    met = stored(member.join(stored(shared, "buckets").select("bucket"), "bucket").dropDuplicates(["bucket", "node"]), "met")
    sizes = met.groupBy("bucket").agg(F.count("*").alias("n"))
    ranks = met.select("bucket", "node").join(stored(sizes, "sizes"), "bucket").groupBy("node").agg(F.sum("n").alias("n"))
    rank = F.struct("n", "node").alias("rank")
    return stored(met.join(stored(ranks, "ranks"), "node").select("bucket", "node", "bits", rank), "meetings")


def _links_between(member: DataFrame, texts: DataFrame, similarity: float, most: int = 512) -> DataFrame:
    """Links (a, b) between texts of different groups in the same bucket, by comparing them all.

    A bucket is cut into parts of about ``most`` texts, and each task compares two parts. Only links
    leave it, so what a bucket returns doesn't grow with its pairs.
    """
    sizes = stored(member.groupBy("bucket").agg(F.ceil(F.count("*") / most).cast("int").alias("parts")), "parts")
    own = member.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    against = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = against.select("bucket", "node", "root", "bits.*", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    most_bits = most_different(similarity)

    def compare(group: pa.Table) -> pa.Table:
        node, root, low, high, part, bucket = (group[c].to_numpy() for c in ("node", "root", "low", "high", "part", "bucket"))
        bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        left, right = [], []
        two = group["i"][0] != group["j"][0]
        for k in range(len(group)):
            differ = np.bitwise_count(low ^ low[k]).astype(int) + np.bitwise_count(high ^ high[k])
            fits = (differ <= most_bits) & (root > root[k]) & ((part != part[k]) if two else True)
            at = np.flatnonzero(fits)
            # A pair that meets in several buckets is compared in the first of them.
            first = bands[k][(bands[at] == bands[k]).argmax(1)] == bucket[k]
            left.append(np.full(int(first.sum()), k))
            right.append(at[first])
        left, right = np.concatenate(left), np.concatenate(right)
        near = similarities(group["text"].combine_chunks(), left, right) >= similarity - ROUNDING
        return pa.table({"a": node[left[near]], "b": node[right[near]]})

    return rows.join(texts, "node").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def _groups(docs: DataFrame, similarity: float) -> DataFrame:
    """(node, root) for the texts, by hash, that are linked to others."""
    most = most_different(similarity)
    prints = stored(docs.where("text is not null").select("node", "id", _print("text", similarity).alias("print")), "prints")
    met = _meetings(prints)
    hubs = met.groupBy("bucket").agg(F.max(F.struct("rank", "bits")).alias("hub"))
    hubs = stored(hubs.select("bucket", F.col("hub.rank").alias("hub"), F.col("hub.bits").alias("hub_bits")), "hubs")
    near_hub = met.join(hubs, "bucket").where((F.col("node") != F.col("hub.node")) & _close("bits", "hub_bits", most))
    pairs = stored(near_hub.select(F.col("node").alias("a"), F.col("hub.node").alias("b"), "hub.n").distinct(), "pairs")

    # One row with each text that met another: that of its smallest document id.
    first = prints.groupBy("node").agg(F.min(F.struct("id", "print.bands")).alias("first"))
    first = first.join(met.select("node").distinct(), "node").select("node", "first.*")
    texts = docs.join(stored(first, "first-ids"), ["node", "id"]).dropDuplicates(["node", "id"]).select("node", "text", "bands")
    found = _Texts(stored(texts, "texts"), similarity)
    found.verify(pairs.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")))
    found.verify(stored(found.apart(pairs.select("a", "b")), "pairs-apart"))

    root = F.coalesce("node_root", "node").alias("root")
    grouped = met.join(_root(found.roots, "node"), "node", "left").select("bucket", "node", root, "bits")
    mixed = grouped.groupBy("bucket").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first < last")
    member = stored(grouped.join(stored(mixed, "mixed").select("bucket"), "bucket"), "mixed-members")
    other = member.select(F.col("bucket").alias("same"), F.col("root").alias("other"), F.col("bits").alias("other_bits"))
    close = (F.col("bucket") == F.col("same")) & (F.col("root") != F.col("other")) & _close("bits", "other_bits", most)
    found.add(_links_between(stored(member.join(other, close, "left_semi"), "open"), found.texts, similarity))
    return found.roots


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_id, class_id) for every document.

    Two documents are linked if their texts are equal, or if the probability Jaccard similarity of
    their five-word shingles, weighted by count, is at least ``similarity``. A class is a group of
    documents connected by links. ``text_id`` is the hash of the text, and ``class_id`` that of one
    text in the class. A null text is in a class of its own with ``text_id`` null; texts without
    words are linked to equal texts only. Repeated rows come back as often as they stand.

    At exactly the least similarity, banding misses one link in 20,000; above it, fewer. The lower it is,
    the more pairs must be compared; below about 0.075 it is refused.
    """
    own = docs.select(
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("node"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        "text",
        "doc_id",
    )
    roots = _groups(own.drop("doc_id"), similarity)
    alone = F.xxhash64(F.lit("no text"), "id")
    return (
        own.select("doc_id", "id", "node")
        .join(roots, "node", "left")
        .select("doc_id", F.col("node").alias("text_id"), F.coalesce("root", "node", alone).alias("class_id"))
    )


def one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Of each class of near duplicates, one document: that with the smallest ``doc_id``."""
    classes = near_duplicates(docs, similarity)
    kept = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "text_id")).alias("kept"))
    kept = stored(kept.select(F.col("kept.doc_id").alias("id"), F.col("kept.text_id").alias("node")), "kept")
    text_id = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", text_id.alias("text_id"))
    same = row["doc_id"].eqNullSafe(kept["id"]) & row["text_id"].eqNullSafe(kept["node"])
    return row.join(kept, same).dropDuplicates(["id", "node"]).select("row.*")
