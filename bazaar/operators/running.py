"""Running sums and ranks over groups too large for one task.

A window over a whole month or table sorts all its rows in one task. Here rows are dealt out by ranges of
their group and order, each task sums up its own range, and the totals of the ranges before it are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import work_dir

PART = "_part"


def with_running_sums(df: DataFrame, groups: Sequence[str], order: Sequence[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with a column for each of ``sums``: its sum over the rows of the group up to this one.

    With ``F.lit(1)`` it is the row's rank. ``order`` should tell the rows of a group apart; rows that are
    equal in it follow each other in any order. Groups may have nulls. The rows are written once, as a row
    must stay in the same range while the totals are added.
    """
    spark = df.sparkSession
    values = {f"_{name}": value for name, value in sums.items()}
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumns(values).repartitionByRange(parts, *[F.col(g) for g in groups], *order)
    path = work_dir(spark, "ranges")
    ranged.withColumn(PART, F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    # A row for each range and group that meet: about as many as there are ranges and groups.
    totals = rows.groupBy(PART, *groups).agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*groups).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        F.struct(PART, *groups).alias("_range"), *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values]
    )
    within = Window.partitionBy(PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = rows.select("*", F.struct(PART, *groups).alias("_own"), *[F.sum(v).over(within).alias(f"{v}_within") for v in values])
    done = own.join(before, F.col("_own").eqNullSafe(F.col("_range")))
    return done.select(*df.columns, *[(F.col(f"_{n}_before") + F.col(f"_{n}_within")).alias(n) for n in sums])
