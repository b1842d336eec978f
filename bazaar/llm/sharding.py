"""Contiguous shards of about equal size in bytes.

Rows are put in order of their id over partitions. The totals of the partitions, added up in order,
say how many bytes and rows lie before each of them, so every row's place in the whole table follows
from its place in its own partition. The whole length is then cut at equal steps. No task sees more
than one partition, and only two numbers a partition are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored


def _before(totals: DataFrame, part: str, *sums: str) -> DataFrame:
    """Running sums of a small table in order of ``part``, each row's own values left out."""
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums])


def byte_shards(rows: DataFrame, order: str, size: str, shards: int) -> DataFrame:
    """The columns of ``rows`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, the place in it from 0.

    Each shard holds a run of rows in order of the column ``order``. A row belongs to the shard in
    which its middle byte falls when the total of ``size`` is cut into equal parts, so a shard is off
    its target by one row at most. A row larger than the target leaves neighbouring shards empty.

    A null or negative size counts as 0. Rows with a null in ``order`` come first; those that are equal
    in it follow each other by size, and any order of the rest is right. An empty table has no shards.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced.

    All columns of ``rows`` are shuffled, so leave out texts where an id does.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row")
    bytes_ = F.greatest(F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)), F.lit(0)).alias("size")
    own = rows.select(row, F.col(f"`{order}`").alias("key"), bytes_)
    # Stored, as a row's partition must stay the same in all that follows.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(own.repartitionByRange(parts, "key", "size").withColumn("part", F.spark_partition_id()), "ranges")

    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = F.broadcast(_before(totals, "part", "bytes", "rows"))  # a row for each partition
    total = F.broadcast(totals.agg(F.greatest(F.sum("bytes"), F.lit(1)).alias("total")))
    within = Window.partitionBy("part").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranged.withColumns({"end": F.sum("size").over(within), "nth": F.row_number().over(within)})
        .join(before, "part")
        .crossJoin(total)
        .select("row", _shard(shards).alias("shard"), (F.col("rows_before") + F.col("nth") - 1).alias("nth"))
    )
    placed = stored(placed, "placed")
    first = F.broadcast(placed.groupBy("shard").agg(F.min("nth").alias("first")))  # a row for each shard
    return placed.join(first, "shard").select("row.*", "shard", (F.col("nth") - F.col("first")).alias("slot"))


def _shard(shards: int) -> Column:
    """The part of the total in which the middle of a row lies, from its end and size."""
    middle = (F.col("bytes_before") + F.col("end") - F.col("size") / 2) / F.col("total")
    return F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int")
