"""Marts that are built from one stored star, and the tests that run on them."""

from __future__ import annotations

import os

import pytest

from bazaar.operators.mart_quality import TableTest, mart_tests, run_tests
from bazaar.operators.quality import run_suite
from bazaar.plans import jobs, marts
from bazaar.plans.marts import MARTS, build_marts, read_mart
from bazaar.sources.schemas import RAW_SCHEMAS
from bazaar.sources.tables import RawTables
from tests.compare import rows_equal


@pytest.fixture(scope="module")
def built(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("marts"))
    first = jobs.build_marts(spark, sf0001, folder).collect()
    return folder, {r["mart_name"]: r for r in first}


@pytest.mark.parametrize("name", MARTS)
def test_mart_reads_back_equal_to_its_query(spark, sf0001, built, name):
    folder, report = built
    stored, expected = read_mart(spark, f"{folder}/marts", name), getattr(jobs, name)(spark, sf0001)
    assert stored.schema.simpleString() == expected.schema.simpleString()
    same, why = rows_equal([tuple(r) for r in stored.collect()], [tuple(r) for r in expected.collect()], stored.columns)
    assert same, why
    assert report[name]["rows_written"] == stored.count() > 0


def test_partitions_and_sorting(spark, built):
    folder, report = built
    daily = spark.read.parquet(f"{folder}/marts/sales_daily")
    months = daily.selectExpr("date_trunc('month', order_date)").distinct().count()
    folders = [f for f in os.listdir(f"{folder}/marts/sales_daily") if f.startswith("order_month=")]
    assert report["sales_daily"]["partitions"] == months == len(folders)
    one = daily.where("order_month = '2018-05-01'")
    assert "PartitionFilters: [isnotnull(order_month" in one._jdf.queryExecution().toString()
    assert one.where("month(order_date) <> 5").isEmpty() and not one.isEmpty()
    assert {n for n, r in report.items() if r["partitions"] is not None} == {"sales_daily", "retention_quarterly"}
    part = next(f for f in os.listdir(f"{folder}/marts/churn_risk") if f.startswith("part-"))
    risk = spark.read.parquet(f"{folder}/marts/churn_risk/{part}").select("churn_risk_segment", "customer_state").collect()
    assert [tuple(r) for r in risk] == sorted((tuple(r) for r in risk), key=lambda r: (r[0], r[1] or ""))


def test_a_rebuild_replaces_all_marts_and_an_empty_one_is_stored(spark, built, scratch):
    folder, _ = built
    none = RawTables(*[spark.createDataFrame([], RAW_SCHEMAS[f"{t}_raw"]) for t in (
        "orders", "customers", "order_items", "order_payments", "order_reviews", "products", "sellers",
    )])
    report = build_marts(spark, none, folder, "2018-10-01").collect()
    assert {r["mart_name"]: r["rows_written"] for r in report} == dict.fromkeys(MARTS, 0)
    assert all(read_mart(spark, f"{folder}/marts", name).isEmpty() for name in MARTS)


def test_marts_read_the_fact_by_customer_without_a_shuffle(spark, sf0001, scratch, monkeypatch):
    plans, store = {}, marts.store_mart

    def noted(df, folder, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, folder, name)

    monkeypatch.setattr(marts, "store_mart", noted)
    jobs.build_marts(spark, sf0001, scratch)
    for name in ("customer_cohorts", "retention_monthly", "retention_quarterly", "churn_risk", "geographic_performance"):
        shuffles = [line for line in plans[name].splitlines() if "ENSURE_REQUIREMENTS" in line]
        assert not [line for line in shuffles if "hashpartitioning(customer_id" in line], name


def test_a_broken_test_reports_an_error_and_the_others_run(spark):
    table = spark.createDataFrame([(1, "a"), (1, "b"), (None, "3")], "id int, text string")
    tests = [
        TableTest("null", "t", "id IS NULL"),
        TableTest("no such column", "t", "other > 1"),
        TableTest("fails while running", "t", "CAST(text AS int) > 1"),
        TableTest("repeated", "t", key=("id",)),
        TableTest("sound", "t", "id > 5"),
    ]
    found = run_tests(spark, {"t": table}.__getitem__, tests)
    assert {r["test_name"]: (r["failures"], r["status"]) for r in found.collect()} == {
        "null": (1, "fail"),
        "no such column": (None, "error"),
        "fails while running": (None, "error"),
        "repeated": (1, "fail"),
        "sound": (0, "pass"),
    }


def test_raw_suite_survives_an_error_while_running(spark):
    table = spark.createDataFrame([("a",)], "text string")
    tests = [
        ("broken", "fail", lambda: table.selectExpr("CAST(text AS bigint) AS failures")),
        ("sound", "fail", lambda: table.selectExpr("0L AS failures")),
    ]
    assert {r["test_name"]: r["status"] for r in run_suite(spark, tests).collect()} == {"broken": "error", "sound": "pass"}


def test_every_mart_has_tests_that_can_run(spark, sf0001, scratch):
    found = jobs.run_mart_suites(spark, sf0001, scratch).collect()
    assert len(found) == len({t.name for t in mart_tests()}) and {t.table for t in mart_tests()} == set(MARTS)
    assert not [r["test_name"] for r in found if r["status"] == "error"]
    assert not [r["test_name"] for r in found if r["status"] == "fail" and r["test_name"].startswith(("unique", "values"))]
