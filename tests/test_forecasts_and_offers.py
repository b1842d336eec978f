"""Running sums, baskets, forecasts and the quality of churn predictions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bazaar.operators import baskets
from bazaar.operators.churn_quality import account_churn, ranking_quality
from bazaar.operators.demand import demand_forecast
from bazaar.operators.running import with_running_sums
from bazaar.session import stored
from bazaar.sources.schemas import RAW_SCHEMAS
from bazaar.sources.tables import RawTables


def test_running_sums_equal_those_of_one_window(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, 1.5, 2.5, 9.0]), i, rng.randrange(9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "team string, score double, id long, n long")
    order = [F.col("score").desc_nulls_last(), F.col("id")]
    found = with_running_sums(df, ["team"], order, {"rank": F.lit(1), "upto": F.col("n")}).collect()
    expected, state = set(), {}
    for team, score, i, n in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2])):
        rank, upto = state.get(team, (0, 0))
        state[team] = (rank + 1, upto + n)
        expected.add((team, score, i, n, *state[team]))
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)
    assert with_running_sums(df.limit(0), ["team"], order, {"rank": F.lit(1)}).isEmpty()


def test_pairs_of_a_very_large_order(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART", 7)
    held = [("big", f"p{i:03}") for i in range(60)] + [("two", "p001"), ("two", "x"), ("one", "x")]
    found = baskets.product_pairs(spark.createDataFrame(held, "order_id string, product_id string")).collect()
    expected = {(a, b, 1) for a, b in combinations([p for _, p in held[:60]], 2)} | {("p001", "x", 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_area_under_the_curve_counts_ties_half(spark):
    rng = random.Random(2)
    rows = [(float(rng.random() < 0.4), rng.choice([0.05, 0.3, 0.31, 0.9, 1.0])) for _ in range(300)]
    found = ranking_quality(spark.createDataFrame(rows, "label double, probability double")).first()
    gone, stayed = ([p for label, p in rows if label == kind] for kind in (1, 0))
    auc = sum((a > b) + (a == b) / 2 for a in gone for b in stayed) / len(gone) / len(stayed)
    tenths = {}
    for label, p in rows:
        tenths.setdefault(min(int(p * 10), 9), []).append((p, label))
    error = sum(abs(sum(p - label for p, label in t)) for t in tenths.values()) / len(rows)
    assert (found["customers"], found["churned_customers"]) == (300, len(gone))
    assert found["auc"] == pytest.approx(auc) and found["calibration_error"] == pytest.approx(error)
    one_kind = ranking_quality(spark.createDataFrame([(1.0, 0.5)], "label double, probability double")).first()
    assert tuple(one_kind) == (1, 1, None, 0.5)
    none = ranking_quality(spark.createDataFrame([], "label double, probability double")).first()
    assert tuple(none) == (0, 0, None, None)


def test_churn_predictions_know_nothing_after_the_cutoff(spark, sf001):
    r = RawTables.load(spark, sf001)
    cut = F.lit("2018-04-01").cast("timestamp_ntz")
    before = r.orders.where(F.col("order_purchase_timestamp") < cut)
    before = before.withColumn("order_delivered_customer_date", F.when(F.col("order_delivered_customer_date") < cut, F.col("order_delivered_customer_date")))
    full, cut_off = (
        {x["customer_id"]: x["probability"] for x in account_churn(orders, r.customers, r.items, r.reviews, "2018-04-01").collect()}
        for orders in (r.orders, before)
    )
    assert full.keys() == cut_off.keys() and all(cut_off[k] == pytest.approx(p) for k, p in full.items())
    accounts = {x[0] for x in before.join(r.customers, "customer_id").where("substr(md5(customer_id), 1, 1) < '4'").select("customer_id").collect()}
    assert full.keys() == accounts


def sales(spark, days: dict[int, int]):
    """Orders, items and products with so many items sold on each day, counted back from the last."""
    last = dt.datetime(2018, 6, 30, 12)
    orders = [(f"o{d}", "c", "delivered", last - dt.timedelta(days=d), None, None, None, None) for d in days]
    items = [(f"o{d}", i, "p", "s", None, None, None) for d, n in days.items() for i in range(n)]
    products = [("p", "pet_shop", *[None] * 7)]
    rows = zip((orders, items, products), ("orders_raw", "order_items_raw", "products_raw"))
    return [spark.createDataFrame(x, RAW_SCHEMAS[t]) for x, t in rows]


def test_forecast_follows_sales_and_the_backtest_ignores_the_last_days(spark):
    steady = {d: 2 for d in range(28 * 8)}
    row = demand_forecast(*sales(spark, steady)).first()
    assert tuple(row)[1:] == (56, 56, 56.0, 56.0)
    changed = demand_forecast(*sales(spark, {d: 9 if d < 28 else n for d, n in steady.items()})).first()
    assert (changed["actual_items"], changed["backtest_items"]) == (252, 56.0)
    assert 56 < changed["forecast_items"] <= 252
    new = demand_forecast(*sales(spark, {0: 5})).first()
    assert tuple(new)[1:] == (5, 0, 0.0, 5.0)
    assert demand_forecast(*sales(spark, {})).isEmpty()


def _offers_by_hand(bought: dict[str, list[tuple[str, ...]]], k: int = 5) -> set[tuple]:
    """What to offer each person, from the products of each of their orders."""
    orders = [set(o) for held in bought.values() for o in held]
    found = set()
    for person, held in bought.items():
        own = {p for o in held for p in o}
        score = Counter(c for p in own for o in orders if p in o for c in o - own)
        best = sorted(score, key=lambda c: (-score[c], -sum(c in o for o in orders), c))
        found |= {(person, i, c, score[c]) for i, c in enumerate(best[:k], 1)}
    return found


def _offers(spark, bought):
    ids = [(f"{person}-{i}", person, products) for person, held in bought.items() for i, products in enumerate(held)]
    orders = spark.createDataFrame([(o, p, "delivered") for o, p, _ in ids], "order_id string, customer_id string, order_status string")
    customers = spark.createDataFrame([(p, p) for p in bought], "customer_id string, customer_unique_id string")
    items = spark.createDataFrame([(o, p) for o, _, products in ids for p in products], "order_id string, product_id string")
    return {tuple(r) for r in baskets.cross_sell(orders, customers, items).collect()}


def test_offers_are_the_best_of_all_products_bought_together(spark):
    draw = random.Random(5)
    popular = lambda: f"p{int(40 * draw.random() ** 3):02d}"
    bought = {f"c{i}": [tuple({popular() for _ in range(draw.choice((1, 2, 2, 3, 9)))}) for _ in range(draw.choice((1, 1, 2, 4)))] for i in range(250)}
    assert _offers(spark, bought) == _offers_by_hand(bought)


def test_buyers_of_a_popular_product_do_not_each_gather_all_that_stands_beside_it(spark, monkeypatch):
    bought = {f"a{i}": [("hub", f"once{i}")] for i in range(150)}
    bought |= {f"b{i}": [("hub", f"often{i % 8}")] for i in range(40)}
    bought |= {f"c{i}": [("hub",), (f"own{i}",)] for i in range(150)}
    rows = {}

    def counted(df, purpose):
        kept = stored(df, purpose)
        rows[purpose] = kept.count()
        return kept

    monkeypatch.setattr(baskets, "stored", counted)
    assert _offers(spark, bought) == _offers_by_hand(bought)
    assert rows["candidates"] < 10 * len(bought)  # of more than 150 for each
