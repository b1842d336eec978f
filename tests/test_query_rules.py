"""Rules of single queries, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from bazaar.operators import analytics, quality
from bazaar.plans import jobs
from bazaar.sources.schemas import RAW_SCHEMAS
from bazaar.sources.tables import table_path

T = dt.datetime


def order(i, customer, day, delivered=None, status="delivered"):
    return (f"o{i}", customer, status, day, day, day, delivered or day, day)


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(table_path(folder, name))


def test_require_columns_reports_a_missing_column(spark, scratch):
    rows = spark.createDataFrame([order(1, "c", T(2018, 1, 1))], RAW_SCHEMAS["orders_raw"])
    rows.drop("order_status").write.parquet(table_path(scratch, "orders_raw"))
    found = jobs.require_columns(spark, scratch).first()
    assert (found.row_count, found.missing_columns, found.null_columns, found.ok) == (1, "order_status", "", False)


def test_a_missing_table_fails_only_its_own_tests(spark, scratch):
    write(spark, scratch, orders_raw=[order(1, "c", T(2018, 1, 1))], customers_raw=[("c", "u", "1", "x", "SP")])
    status = {r.test_name: r.status for r in jobs.run_quality_suites(spark, scratch).collect()}
    assert status["unique:orders_raw.order_id"] == "pass"
    assert status["relationships:orders_raw.customer_id"] == "pass"
    assert status["expression:order_fact.payment_reconciliation"] == "error"
    assert any(s == "error" for n, s in status.items() if n.startswith("accepted_range:order_items_raw"))
    assert len(status) == len(quality.declared_tests({}, None))


def test_small_groups_of_buyers_are_counted_exactly(spark):
    orders = [order(i, f"c{i}", T(2018, 1 + i % 12, 1)) for i in range(240)]
    customers = [(f"c{i}", f"person {i // 24 * 12 + i % 12}", "1", "x", "SP") for i in range(240)]
    frames = [spark.createDataFrame(r, RAW_SCHEMAS[t]) for r, t in ((orders, "orders_raw"), (customers, "customers_raw"))]
    assert {r.approx_buyers for r in analytics.approx_distinct_buyers(*frames).collect()} == {10.0}


def test_churn_features_know_nothing_after_the_cutoff(spark):
    before, after = T(2018, 2, 1), T(2018, 3, 20)
    orders = [(*order(1, "c", before, after)[:-1], before)]
    review = ("r", "o1", 1, None, None, after, after)
    tables = {
        "orders_raw": orders,
        "customers_raw": [("c", "u", "1", "x", "SP")],
        "order_items_raw": [("o1", 1, "p", "s", before, None, None)],
        "order_reviews_raw": [review],
    }
    frames = [spark.createDataFrame(rows, RAW_SCHEMAS[t]) for t, rows in tables.items()]
    row = analytics.churn_training_set(*frames, cutoff="2018-03-01").first()
    assert (row.avg_delay_days, row.late_share, row.avg_review, row.low_review_share) == (0.0, 0.0, 3.0, 0.0)
