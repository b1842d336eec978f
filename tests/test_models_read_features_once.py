"""Models are fitted and applied on stored features, so that the joins behind these run once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.operators import analytics, churn_quality
from bazaar.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def shop(spark):
    """Made-up orders of 40 accounts; every third account orders again later."""
    orders, items = [], []
    for i in range(40):
        for day in [dt.datetime(2017, 6, 1) + dt.timedelta(days=i)] + [dt.datetime(2018, 1, 5)] * (i % 3 == 0):
            key = f"o{len(orders)}"
            orders.append((key, f"c{i}", "delivered", day, day, day, day + dt.timedelta(days=i % 9), day + dt.timedelta(days=5)))
            items.append((key, 1, "p", "s", day, i + 1, 1))
    customers = spark.createDataFrame([(f"c{i}", f"u{i}", "1", "rio", "RJ") for i in range(40)], RAW_SCHEMAS["customers_raw"])
    lines = spark.createDataFrame(items, "order_id string, order_item_id bigint, product_id string, seller_id string, at timestamp_ntz, price int, freight_value int")
    lines = lines.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("price", "freight_value")})
    reviews = spark.createDataFrame([], RAW_SCHEMAS["order_reviews_raw"])
    return spark.createDataFrame(orders, RAW_SCHEMAS["orders_raw"]), customers, lines, reviews


@pytest.mark.parametrize("model", ["clusters", "churn", "accounts"])
def test_results_come_from_stored_features(shop, capsys, model):
    orders, customers, items, reviews = shop
    if model == "clusters":
        found = analytics.customer_value_clusters(orders, customers, items)
    elif model == "churn":
        found = analytics.churn_model(orders, customers, items, reviews, "2018-01-01")
    else:
        found = churn_quality.account_churn(orders, customers, items, reviews, "2018-01-01")
    assert found.count() == (40 if model != "accounts" else customers.where(churn_quality.held_out("customer_id")).count())
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "SortMergeJoin" not in plan and "ExistingRDD" not in plan
