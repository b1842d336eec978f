"""Distinct counts beside other measures. The rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.functions.expressions import count_if, is_first
from bazaar.operators import warehouse
from bazaar.sources.schemas import RAW_SCHEMAS


def test_first_rows_count_distinct_values(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("a", None), (None, 3), (None, 3), ("b", None)]
    df = spark.createDataFrame(rows, "team string, n int").withColumn("new", is_first("n", "team"))
    found = df.groupBy("team").agg(count_if(F.col("new")).alias("marks"), F.count_distinct("n").alias("n")).collect()
    assert {(r["team"], r["marks"]) for r in found} == {(r["team"], r["n"]) for r in found} == {("a", 2), (None, 1), ("b", 0)}


def test_order_items_count_products_and_sellers_once(spark):
    one, rows = Decimal("1.00"), [("o1", "p1", "s1"), ("o1", "p1", "s2"), ("o1", "p2", "s2"), ("o2", "p1", None)]
    items = spark.createDataFrame([(o, i, p, s, None, one, one) for i, (o, p, s) in enumerate(rows)], RAW_SCHEMAS["order_items_raw"])
    found = warehouse.item_rollup(items).select("order_id", "total_products", "total_sellers", "total_order_value").collect()
    assert {tuple(r) for r in found} == {("o1", 2, 2, Decimal("6.00")), ("o2", 1, 0, Decimal("2.00"))}


def _some(spark, table):
    """Two rows that no optimizer can foresee."""
    fields = StructType.fromDDL(RAW_SCHEMAS[table])
    value = lambda f: F.lit(None) if f.dataType.typeName() == "timestamp_ntz" else F.col("id")
    return spark.range(2).select(*[value(f).cast(f.dataType).alias(f.name) for f in fields])
