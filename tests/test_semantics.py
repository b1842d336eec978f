"""Small hand-made cases that pin the rules most easily got wrong.

All ids, times and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaar.functions.expressions import cap, round_half_away
from bazaar.operators import quality, reports, staging, warehouse
from bazaar.operators.marts import churn, cohorts
from bazaar.sources.schemas import RAW_SCHEMAS

T = dt.datetime


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def order(oid, cust, status, bought, delivered=None, estimate=None):
    return (oid, cust, status, bought, bought, bought, delivered, estimate)


def test_whole_days_truncate_toward_zero(spark):
    rows = [
        order("o1", "c1", "delivered", T(2018, 1, 1, 23), T(2018, 1, 2, 1), T(2018, 1, 1, 12)),
        order("o2", "c1", "delivered", T(2018, 1, 5), T(2018, 1, 3, 12), T(2018, 1, 10)),
        order("o3", "c1", "delivered", T(2018, 1, 5), None, T(2018, 1, 10)),
    ]
    out = {r.order_id: r for r in staging.clean_orders(raw(spark, "orders_raw", rows)).collect()}
    assert out["o1"].delivery_days == 0
    assert out["o1"].delivery_delay_days == 0  # 13 hours late is still day 0
    assert out["o2"].delivery_days == -1
    assert out["o3"].delivery_days is None
    assert out["o3"].has_data_quality_issue is True and out["o3"].is_delivered is False


def test_cap_keeps_null_and_rounding_is_half_away(spark):
    df = spark.createDataFrame([(None,), (150.0,), (2.675,), (-2.675,), (1.005,)], "x double")
    got = df.select(cap("x").alias("c"), round_half_away("x").alias("r")).collect()
    assert got[0].c is None
    assert got[1].c == 100.0
    assert [g.r for g in got[2:]] == [2.68, -2.68, 1.01]


def test_sunday_weeks(spark):
    bounds = spark.createDataFrame([(dt.date(2017, 1, 1), dt.date(2018, 1, 1))], "start date, end date")
    cal = {r.date_day: r for r in warehouse.calendar(bounds).collect()}
    assert cal[dt.date(2017, 1, 1)].week_of_year == 1
    assert cal[dt.date(2018, 1, 1)].week_of_year == 0
    assert cal[dt.date(2017, 3, 31)].same_day_last_month == dt.date(2017, 2, 28)
    assert len(cal) == 366


def test_payment_types_distinct_sorted_and_cent_tolerance(spark):
    orders = raw(spark, "orders_raw", [order("o1", "c1", "delivered", T(2018, 1, 1)),
                                       order("o2", "c1", "delivered", T(2018, 1, 2)),
                                       order("o3", "c1", "canceled", T(2018, 1, 3))])
    customers = raw(spark, "customers_raw", [("c1", "u1", "01310", "sao paulo", "SP")])
    items = raw(spark, "order_items_raw", [
        ("o1", 1, "p1", "s1", T(2018, 1, 3), Decimal("10.00"), Decimal("0.00")),
        ("o2", 1, "p1", "s1", T(2018, 1, 3), Decimal("10.00"), Decimal("0.00")),
    ])
    payments = raw(spark, "order_payments_raw", [
        ("o1", 1, "voucher", 1, Decimal("3.00")),
        ("o1", 2, " Boleto", 2, Decimal("4.00")),
        ("o1", 3, "VOUCHER ", 1, Decimal("3.01")),
        ("o2", 1, "credit_card", 3, Decimal("10.02")),
    ])
    reviews = raw(spark, "order_reviews_raw", [
        ("r1", "o1", 1, None, None, T(2018, 2, 1), T(2018, 2, 2)),
        ("r2", "o1", 5, None, "ok", T(2018, 2, 1), T(2018, 2, 2)),
    ])
    fact = {r.order_id: r for r in warehouse.order_fact(orders, customers, items, payments, reviews).collect()}
    assert fact["o1"].payment_types == "boleto, voucher"
    assert fact["o1"].payment_methods_count == 2
    assert fact["o1"].has_payment_mismatch is False  # off by one cent
    assert fact["o2"].has_payment_mismatch is True  # off by two cents
    assert fact["o1"].review_score == 3.0 and fact["o1"].review_sentiment == "positive"
    assert fact["o3"].total_order_value == Decimal("0.00")
    assert fact["o3"].max_installments == 1 and fact["o3"].payment_types is None
    assert fact["o3"].review_score is None


def test_unknown_customer_dropped_and_found_by_key_check(spark):
    orders = raw(spark, "orders_raw", [order("o1", "ghost", "delivered", T(2018, 1, 1))])
    customers = raw(spark, "customers_raw", [("c1", "u1", "01310", "x", "SP")])
    empty = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in RAW_SCHEMAS}
    fact = warehouse.order_fact(orders, customers, empty["order_items_raw"], empty["order_payments_raw"],
                                empty["order_reviews_raw"])
    assert fact.count() == 0
    orphans = quality.relationships(orders, "customer_id", customers, "customer_id").collect()
    assert [(r.customer_id, r.child_rows) for r in orphans] == [("ghost", 1)]


@pytest.mark.parametrize("sold, tier", [(0, "no_sales"), (1, "low_volume"), (9, "low_volume"), (10, "moderate"),
                                         (49, "moderate"), (50, "popular"), (99, "popular"), (100, "best_seller")])
def test_product_tier_boundaries(spark, sold, tier):
    products = raw(spark, "products_raw", [("p1", "toys", 1.0, 1.0, 1, 100.0, 1.0, 1.0, 1.0)])
    items = raw(spark, "order_items_raw", [(f"o{i}", 1, "p1", "s1", T(2018, 1, 1), Decimal("1.00"), Decimal("0.00"))
                                           for i in range(sold)])
    reviews = spark.createDataFrame([], RAW_SCHEMAS["order_reviews_raw"])
    row = warehouse.product_dimension(products, items, reviews).first()
    assert row.sales_tier == tier and row.total_items_sold == sold


def test_churn_score_for_one_old_on_time_order(spark):
    fact = spark.createDataFrame(
        [("c1", "o1", "delivered", dt.date(2018, 1, 1), Decimal("50.00"), 5.0, False)],
        "customer_id string, order_id string, order_status string, order_purchase_date date, "
        "total_order_value decimal(18,2), review_score double, is_late_delivery boolean",
    )
    dim = spark.createDataFrame([("k1", "c1", "SP", "x", "one_time")],
                                "customer_key string, customer_id string, customer_state string, "
                                "customer_city string, customer_segment string")
    row = churn.churn_risk(dim, fact, dt.date(2018, 1, 1) + dt.timedelta(days=200)).first()
    # recency 100 x 0.35 + engagement (0 = 0) 30 x 0.20 = 41
    assert row.churn_risk_score == 41.0
    assert row.churn_status == "Churned" and row.churn_risk_segment == "Medium Risk"


def test_payback_never_marked_in_first_quarter(spark):
    q = spark.createDataFrame(
        [(dt.date(2017, 1, 1), "SP", "x", 0, 1, 100.0, Decimal("100.00"), 100.0),
         (dt.date(2017, 1, 1), "AC", "y", 0, 1, 10.0, Decimal("10.00"), 100.0),
         (dt.date(2017, 1, 1), "AC", "y", 1, 1, 45.0, Decimal("45.00"), 100.0)],
        "cohort_quarter_start date, customer_state string, customer_city string, quarters_since_cohort bigint, "
        "cohort_size bigint, ltv_to_date double, cumulative_revenue decimal(18,2), retention_rate_pct double",
    )
    out = {(r.customer_state, r.quarters_since_cohort): r for r in cohorts.unit_economics(q).collect()}
    assert out[("SP", 0)].has_paid_back_cac is True and out[("SP", 0)].payback_quarter is None
    assert out[("AC", 1)].payback_quarter == 1
    assert out[("SP", 0)].cac == 60.0 and out[("AC", 0)].cac == 40.0


def test_status_breakdown_and_buckets(spark):
    fact = spark.createDataFrame(
        [("o1", "delivered", True, 7, 5.0), ("o2", "delivered", True, 8, 3.0), ("o3", "canceled", False, None, None)],
        "order_id string, order_status string, is_delivered boolean, delivery_days bigint, review_score double",
    )
    shares = {r.order_status: r.percentage for r in reports.status_breakdown(fact).collect()}
    assert shares == {"delivered": 66.67, "canceled": 33.33}
    buckets = {r.delivery_bucket: r.orders for r in reports.delivery_buckets(fact).collect()}
    assert buckets == {"≤7 days": 1, "8-14 days": 1}


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from bazaar.plans import jobs

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(jobs.sales_daily(spark, sf0001).collect(), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(jobs.sales_daily(spark, sf0001).collect(), key=repr)
    assert a == b


def test_plan_has_no_python_or_cartesian_steps(spark, sf0001):
    from bazaar.plans import jobs

    plan = jobs.sales_monthly(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    scan = jobs.monthly_revenue(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan


def test_accepted_range_nulls_pass(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (5.0,)], "x double")
    assert quality.accepted_range(df, "x", 0, 1).count() == 2
    assert quality.accepted_range(df, "x", 0, None).count() == 1
