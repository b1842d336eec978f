"""Reports on the marts, from small made-up marts with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bazaar.operators import reports
from bazaar.operators.complaints import complaint_words
from bazaar.sources.schemas import RAW_SCHEMAS


def rows(df):
    return [tuple(r) for r in df.collect()]


def by_key(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.fixture(scope="module")
def daily(spark):
    day = lambda m, d: dt.date(2018, m, d)
    return spark.createDataFrame(
        [
            (day(1, 3), "SP", "santos", "toys", "low", 2, Decimal(100), 50.0),
            (day(1, 9), "SP", "campinas", "toys", "low", 1, Decimal(50), 30.0),
            (day(1, 9), "RJ", "rio", None, None, 1, Decimal(10), 10.0),
            (day(2, 1), "SP", "santos", "toys", "low", 4, Decimal(240), 60.0),
            (day(2, 2), None, None, "toys", "low", 1, Decimal(10), None),
        ],
        "order_date date, customer_state string, customer_city string, product_category string, product_tier string, "
        "total_orders bigint, total_revenue decimal(18,2), avg_order_value double",
    )


def test_revenue_trend(daily):
    # January: the means 40 and 10 of two groups; growth from 160 to 250.
    assert by_key(reports.revenue_trend(daily)) == {
        "2018-01": (Decimal(160), 4, 25.0, 56.25), "2018-02": (Decimal(250), 5, 60.0, 56.25)
    }
    one = by_key(reports.revenue_trend(daily.where("month(order_date) = 1")))
    assert one["2018-01"][-1] is None


def test_state_leaders_put_an_unknown_state_last_among_equals(daily):
    assert rows(reports.state_leaders(daily)) == [("SP", 7, Decimal(390), 2), ("RJ", 1, Decimal(10), 1), (None, 1, Decimal(10), 0)]
    assert len(rows(reports.state_leaders(daily, 1))) == 1


def test_trailing_sales_end_before_the_given_month(daily):
    assert by_key(reports.trailing_sales(daily, "2018-02-01")) == {dt.date(2018, 1, 1): (Decimal(160), 4)}
    assert by_key(reports.trailing_sales(daily, "2019-02-01")) == {dt.date(2018, 2, 1): (Decimal(250), 5)}


def test_category_leaders(spark):
    perf = spark.createDataFrame(
        [("toys", 2, Decimal(5), 4.0), ("toys", 1, Decimal(5), None), ("art", 1, Decimal(10), 2.0), ("tea", 1, Decimal(11), 5.0), (None, 9, Decimal(99), 5.0)],
        "product_category string, total_orders bigint, total_revenue decimal(18,2), avg_review_score double",
    )
    expected = [("tea", 1, Decimal(11), 5.0), ("art", 1, Decimal(10), 2.0), ("toys", 3, Decimal(10), 4.0)]
    assert rows(reports.category_leaders(perf)) == expected
    assert rows(reports.category_leaders(perf, 2)) == expected[:2]


@pytest.fixture(scope="module")
def retention(spark):
    month = lambda y, m: dt.date(y, m, 1)
    return spark.createDataFrame(
        [
            (month(2016, 12), "2016-12", 0, 100.0, 9, 9, Decimal(900)),
            (month(2017, 1), "2017-01", 0, 100.0, 4, 4, Decimal(40)),
            (month(2017, 1), "2017-01", 0, 100.0, 6, 6, Decimal(80)),
            (month(2017, 1), "2017-01", 3, 25.0, 1, 4, Decimal(60)),
            (month(2017, 3), "2017-03", 3, 50.0, 1, 2, Decimal(10)),
            (month(2017, 3), "2017-03", 13, 50.0, 1, 2, Decimal(20)),
            (month(2017, 7), "2017-07", 3, 90.0, 9, 10, Decimal(70)),
        ],
        "cohort_month date, cohort_month_name string, months_since_cohort bigint, retention_rate_pct double, "
        "active_customers bigint, cohort_size bigint, cumulative_revenue decimal(18,2)",
    )


def test_retention_matrix(retention):
    found = by_key(reports.retention_matrix(retention))
    assert {k: {age: v for age, v in enumerate(row) if v is not None} for k, row in found.items()} == {
        "2017-01": {0: 100.0, 3: 25.0}, "2017-03": {3: 50.0}, "2017-07": {3: 90.0}
    }
    assert {len(row) for row in found.values()} == {13}


def test_retention_and_revenue_curves(retention):
    assert sorted(rows(reports.retention_curve(retention))) == [
        ("2017-01", 0, 100.0, 10, 10, 100.0), ("2017-01", 3, 25.0, 1, 4, 37.5), ("2017-03", 3, 50.0, 1, 2, 37.5)
    ]
    assert sorted(rows(reports.cohort_revenue_curve(retention))) == [
        ("2017-01", 0, Decimal(120), 10, 12.0), ("2017-01", 3, Decimal(60), 4, 15.0), ("2017-03", 3, Decimal(10), 2, 5.0)
    ]


def test_cohort_value_mix_and_alerts(spark, retention):
    month = lambda y, m: dt.date(y, m, 1)
    cohorts = spark.createDataFrame(
        [
            (month(2016, 12), "2016-12", 1, 999.0, 1.0, Decimal(999), 5.0, 0.0, 0.0, 100.0),
            (month(2017, 1), "2017-01", 2, 10.0, 1.0, Decimal(20), 4.0, 10.0, 20.0, 70.0),
            (month(2017, 1), "2017-01", 1, 30.0, 2.0, Decimal(30), None, 30.0, 20.0, 50.0),
            (month(2017, 2), "2017-02", 1, 20.0, 1.0, Decimal(20), 3.0, 40.0, 20.0, 30.0),
            (month(2017, 3), "2017-03", 1, None, 1.0, Decimal(0), 3.0, None, None, None),
        ],
        "cohort_month date, cohort_month_name string, cohort_size bigint, customer_ltv double, avg_orders_per_customer double, "
        "total_revenue decimal(18,2), avg_review_score double, loyal_pct double, repeat_pct double, one_time_pct double",
    )
    ltv, mix = reports.cohort_ltv(cohorts), reports.cohort_segment_mix(cohorts)
    assert by_key(ltv) == {
        "2017-01": (3, 20.0, 1.5, Decimal(50), 4.0, 1), "2017-02": (1, 20.0, 1.0, Decimal(20), 3.0, 2), "2017-03": (1, None, 1.0, Decimal(0), 3.0, None)
    }
    assert by_key(mix) == {
        "2017-01": (20.0, 20.0, 60.0), "2017-02": (40.0, 20.0, 30.0), "2017-03": (None, None, None), "all": (30.0, 20.0, 45.0)
    }
    # A cohort of unknown value is never the best one.
    assert rows(reports.cohort_alerts(ltv, mix, reports.retention_curve(retention))) == [
        ("2017-01", 20.0, 30.0, False, 37.5, True, 45.0, False, 20.0, 24.0)
    ]


def test_complaint_words(spark):
    # Made-up reviews.
    review = lambda i, score, title, text: (f"r{i}", f"o{i}", score, title, text, None, None)
    reviews = spark.createDataFrame(
        [
            review(1, 1, "Não", "chegou. NAO chegou!"), review(1, 1, "Não", "chegou. NAO chegou!"), review(2, 2, None, "chegou tarde"),
            review(3, 5, "Bom", "chegou"), review(4, 3, None, "chegou"), review(5, 4, None, "..."), review(6, 5, None, None), review(7, 5, "bom", None),
        ],
        RAW_SCHEMAS["order_reviews_raw"],
    )
    items = spark.createDataFrame(
        [(f"o{i}", k, p, "s", None, None, None) for i in range(1, 7) for k, p in ((1, "p"), (2, "p"), (3, "gone"))] + [("o7", 1, "q", "s", None, None, None)],
        RAW_SCHEMAS["order_items_raw"],
    )
    products = spark.createDataFrame([("p", "toys") + (None,) * 7, ("q", None) + (None,) * 7], RAW_SCHEMAS["products_raw"])
    assert sorted(rows(complaint_words(reviews, items, products)), key=lambda r: (r[0], r[-1])) == [
        ("toys", "nao", 1, 0, 0.5, 0.0, 1),
        ("toys", "tarde", 1, 0, 0.5, 0.0, 2),
        ("toys", "chegou", 2, 1, 1.0, 1.0, 3),
        ("toys", "bom", 0, 1, 0.0, 1.0, 4),
        ("uncategorized", "bom", 0, 1, 0.0, 1.0, 1),
    ]
    assert complaint_words(reviews.limit(0), items, products).count() == 0
