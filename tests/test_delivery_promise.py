"""Promised delivery times: what they may depend on, and how well they are kept."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from bazaar.operators.delivery import delivery_promise
from bazaar.plans import jobs
from bazaar.sources.tables import RawTables

CUTOFF = "2018-04-01 00:00:00"


def test_promises_are_kept_for_nine_in_ten_orders(spark, sf001):
    found = jobs.delivery_promise(spark, sf001).toPandas()
    orders = RawTables.load(spark, sf001).orders.where(F.col("order_purchase_timestamp") >= CUTOFF)
    assert sorted(found["order_id"]) == sorted(r[0] for r in orders.select("order_id").distinct().collect())
    assert found["promised_days"].notna().all() and (found["promised_days"] >= 0).all()
    arrived = found[found["actual_days"] >= 0]
    actual = arrived["actual_days"].to_numpy()

    def loss(promised):
        late = actual - promised
        return np.where(late > 0, 0.9 * late, -0.1 * late).mean()

    assert 0.85 <= (actual <= arrived["promised_days"]).mean() <= 0.95
    assert loss(arrived["promised_days"].to_numpy()) <= 1.05 * loss(np.quantile(actual, 0.9))


def test_nothing_from_after_the_cutoff_changes_a_promise(spark, sf0001):
    r = RawTables.load(spark, sf0001)
    date = F.col("order_delivered_customer_date")
    # Made-up changes: every later delivery never happened, and every order has another status.
    changed = r.orders.withColumns(
        {"order_delivered_customer_date": F.when(date < CUTOFF, date), "order_status": F.lit("shipped")}
    )
    promised = [
        {x["order_id"]: x["promised_days"] for x in delivery_promise(o, r.customers, r.items, r.sellers, CUTOFF).collect()}
        for o in (r.orders, changed)
    ]
    assert promised[0] == promised[1] != {}


def test_without_history_the_estimate_is_promised(spark, sf0001):
    r = RawTables.load(spark, sf0001)
    rows = delivery_promise(r.orders, r.customers, r.items, r.sellers, "2000-01-01 00:00:00").collect()
    assert rows and all(x["promised_days"] == max(x["estimated_days"] or 0, 0) for x in rows)
    assert delivery_promise(r.orders.limit(0), r.customers, r.items, r.sellers, CUTOFF).count() == 0
