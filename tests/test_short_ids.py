"""Ids that are shortened for joins come back as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from bazaar.functions.expressions import surrogate_key
from bazaar.functions.short_ids import with_id_texts, with_short_ids

# Made up for the test: hexadecimal ids, and texts that are close to one.
DIGITS = "00ff8dc23aa32407d642d4b23f4988fc"
IDS = [DIGITS, DIGITS.upper(), DIGITS + "\n", DIGITS[:-1], DIGITS[:16], "", " ", "7", "\x00" * 16, "pedido-\u00e9", None]


def test_any_id_comes_back_and_none_become_equal(spark):
    ids = spark.createDataFrame([(i, n) for n, i in enumerate(IDS)], "order_id string, n int")
    ids = ids.withColumn("order_key", surrogate_key("order_id"))
    short = with_short_ids(ids)
    assert short.select("order_id").distinct().count() == len(IDS)
    assert short.where(F.length("order_id") == 16).count() == 1
    assert with_short_ids(short).collect() == short.collect()
    assert sorted(with_id_texts(short.withColumn("order_key", F.lit(""))).collect(), key=lambda r: r["n"]) == ids.collect()
