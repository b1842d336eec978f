"""The star schema: a calendar, customer/product/seller dimensions and the order fact.

Design notes for large inputs:

* Child tables (items, payments, reviews) are rolled up to one row per order *before* they are
  joined to orders. All three roll-ups and the de-duplicated orders are hash-partitioned on
  ``order_id``, so the three joins of the fact are co-partitioned sort-merge joins with no further
  exchange. Their rows are dealt out by ``order_id`` before repeats are dropped and distinct values
  counted, so each row is sent once.
* Distinct counts over keys that may be hot (one seller can hold a large share of all items) use
  ``count_distinct``, which Spark plans as a two-level aggregate keyed by (group, value), so no
  single task holds a hot group's distinct set.
* ``collect_set`` is only used for payment types, whose domain is a handful of labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import (
    MONEY,
    count_if,
    is_first,
    ladder,
    sorted_distinct_join,
    surrogate_key,
)
from bazaar.operators.staging import (
    clean_customers,
    clean_order_items,
    clean_orders,
    clean_payments,
    clean_products,
    clean_reviews,
    clean_sellers,
)

# Customer segment by number of orders: >= 3 loyal, 2 repeat, 1 one_time, else unknown.
LOYAL_MIN_ORDERS = 3
# Product sales tier cut-offs by items sold, highest first.
PRODUCT_TIERS = ((100, "best_seller"), (50, "popular"), (10, "moderate"))
# Seller volume tier cut-offs by items sold, highest first.
SELLER_TIERS = ((100, "high_volume"), (50, "medium_volume"), (10, "low_volume"))
# Payments and order value differing by more than this are a mismatch.
PAYMENT_TOLERANCE = "0.01"


def distinct_orders(orders_raw: DataFrame) -> DataFrame:
    """Cleaned orders with exact repeats removed (rows sharing an order id are copies)."""
    return clean_orders(orders_raw).dropDuplicates(["order_id"])


def distinct_reviews(reviews_raw: DataFrame) -> DataFrame:
    """Cleaned reviews, one row per (review_id, order_id) pair."""
    return clean_reviews(reviews_raw.repartition("order_id")).dropDuplicates(["order_id", "review_id"])


# ---------------------------------------------------------------------------------------------
# Calendar


def calendar(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included) of a one-row bounds frame."""
    days = bounds.select(
        F.explode(F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    d = F.col("date_day")
    dow = F.dayofweek(d)
    return days.select(
        F.md5(F.date_format(d, "yyyy-MM-dd")).alias("date_key"),
        d.alias("date_day"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        # Sunday-start weeks; days before the first Sunday of the year are week 0.
        ((F.dayofyear(d) + 7 - dow) / 7).cast("int").alias("week_of_year"),
        dow.alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        dow.isin(1, 7).alias("is_weekend"),
        (~dow.isin(1, 7)).alias("is_weekday"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        F.date_sub(d, 1).alias("previous_day"),
        F.date_add(d, 1).alias("next_day"),
        F.date_sub(d, 7).alias("same_day_last_week"),
        F.add_months(d, -1).alias("same_day_last_month"),
        F.add_months(d, -12).alias("same_day_last_year"),
    )


def date_dimension(orders_raw: DataFrame) -> DataFrame:
    """Calendar over the orders' purchase-date range, both ends included.

    The range is one global min/max aggregate; the calendar it expands to is bounded by the
    number of days in the data, not by the data volume.
    """
    purchase = F.to_date("order_purchase_timestamp")
    bounds = orders_raw.agg(F.min(purchase).alias("start"), F.max(purchase).alias("end"))
    return calendar(bounds)


# ---------------------------------------------------------------------------------------------
# Dimensions


def customer_segment(total_orders: Column) -> Column:
    return ladder(
        [
            (total_orders >= LOYAL_MIN_ORDERS, "loyal"),
            (total_orders == 2, "repeat"),
            (total_orders == 1, "one_time"),
        ],
        "unknown",
    )


def customer_dimension(customers_raw: DataFrame, orders_raw: DataFrame, reviews_raw: DataFrame) -> DataFrame:
    """One row per customer account with order, delivery and review measures and a segment."""
    orders = distinct_orders(orders_raw)
    order_stats = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
    )
    review_stats = (
        distinct_reviews(reviews_raw)
        .select("order_id", "review_id", "review_score")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(
            F.avg("review_score").alias("avg_review_score"),
            F.count_distinct("review_id").alias("total_reviews"),
        )
    )
    total_orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    return (
        clean_customers(customers_raw)
        .join(order_stats, "customer_id", "left")
        .join(review_stats, "customer_id", "left")
        .select(
            surrogate_key("customer_id").alias("customer_key"),
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
            total_orders.alias("total_orders"),
            "first_order_date",
            "last_order_date",
            F.col("avg_delivery_days").cast("double").alias("avg_delivery_days"),
            F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
            F.coalesce("canceled_orders", F.lit(0)).cast("bigint").alias("canceled_orders"),
            F.col("avg_review_score").cast("double").alias("avg_review_score"),
            F.coalesce("total_reviews", F.lit(0)).cast("bigint").alias("total_reviews"),
            customer_segment(total_orders).alias("customer_segment"),
            "has_missing_location",
        )
    )


def _tier(items_sold: Column, cutoffs, low: str, none: str = "no_sales") -> Column:
    rules = [(items_sold >= n, name) for n, name in cutoffs] + [(items_sold > 0, low)]
    return ladder(rules, none)


def product_tier(items_sold: Column) -> Column:
    """The sales tier of a product that sold this many items."""
    return _tier(items_sold, PRODUCT_TIERS, "low_volume")


def product_dimension(products_raw: DataFrame, items_raw: DataFrame, reviews_raw: DataFrame) -> DataFrame:
    """One row per product with sales totals, price range, review measures and a sales tier."""
    items = items_raw.select("order_id", "product_id", "price", "freight_value")
    item_stats = items.repartition("product_id").groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        F.sum("price").alias("total_revenue"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("freight_value").alias("total_freight"),
    )
    # Every pairing of an item with a review of its order: a review of a three-item order
    # counts three times for the mean.
    review_stats = (
        items.select("order_id", "product_id")
        .join(distinct_reviews(reviews_raw).select("order_id", "review_id", "review_score"), "order_id")
        .groupBy("product_id")
        .agg(
            F.avg("review_score").alias("avg_review_score"),
            F.count_distinct("review_id").alias("total_reviews"),
        )
    )
    sold = F.coalesce(F.col("total_items_sold"), F.lit(0)).cast("bigint")
    return (
        clean_products(products_raw)
        .join(item_stats, "product_id", "left")
        .join(review_stats, "product_id", "left")
        .select(
            surrogate_key("product_id").alias("product_key"),
            "product_id",
            "product_category_name_pt",
            "product_category_name_en",
            "product_weight_g",
            "product_volume_cm3",
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            sold.alias("total_items_sold"),
            F.coalesce("total_revenue", F.lit(0)).cast(MONEY).alias("total_revenue"),
            F.col("avg_price").cast("double").alias("avg_price"),
            F.col("min_price").cast(MONEY).alias("min_price"),
            F.col("max_price").cast(MONEY).alias("max_price"),
            F.coalesce("total_freight", F.lit(0)).cast(MONEY).alias("total_freight"),
            F.col("avg_review_score").cast("double").alias("avg_review_score"),
            F.coalesce("total_reviews", F.lit(0)).cast("bigint").alias("total_reviews"),
            product_tier(sold).alias("sales_tier"),
            "has_missing_category",
            "has_missing_dimensions",
        )
    )


def seller_dimension(sellers_raw: DataFrame, items_raw: DataFrame) -> DataFrame:
    """One row per seller with sales totals, mean item price, distinct products and a tier."""
    item_stats = items_raw.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        F.sum("price").alias("total_revenue"),
        F.avg("price").alias("avg_item_price"),
        F.sum("freight_value").alias("total_freight"),
        F.count_distinct("product_id").alias("unique_products_sold"),
    )
    sold = F.coalesce(F.col("total_items_sold"), F.lit(0)).cast("bigint")
    return (
        clean_sellers(sellers_raw)
        .join(item_stats, "seller_id", "left")
        .select(
            surrogate_key("seller_id").alias("seller_key"),
            "seller_id",
            "seller_zip_code_prefix",
            "seller_city",
            "seller_state",
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            sold.alias("total_items_sold"),
            F.coalesce("total_revenue", F.lit(0)).cast(MONEY).alias("total_revenue"),
            F.col("avg_item_price").cast("double").alias("avg_item_price"),
            F.coalesce("total_freight", F.lit(0)).cast(MONEY).alias("total_freight"),
            F.coalesce("unique_products_sold", F.lit(0)).cast("bigint").alias("unique_products_sold"),
            _tier(sold, SELLER_TIERS, "occasional").alias("seller_tier"),
            "has_missing_location",
        )
    )


# ---------------------------------------------------------------------------------------------
# Order fact

FACT_COLUMNS = (
    "order_key",
    "order_id",
    "customer_key",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_purchase_date",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_days",
    "delivery_delay_days",
    "is_delivered",
    "total_products",
    "total_sellers",
    "total_price",
    "total_freight",
    "total_order_value",
    "payment_methods_count",
    "max_installments",
    "total_payment_value",
    "payment_types",
    "review_score",
    "review_sentiment",
    "has_review_comment",
    "is_on_time_delivery",
    "is_late_delivery",
    "has_payment_mismatch",
    "has_data_quality_issue",
)


def item_rollup(items_raw: DataFrame) -> DataFrame:
    """Per order: distinct products and sellers, price, freight and order value totals."""
    items = items_raw.repartition("order_id").select(
        "order_id", "price", "freight_value",
        is_first("product_id", "order_id").alias("new_product"),
        is_first("seller_id", "order_id").alias("new_seller"),
    )
    return items.groupBy("order_id").agg(
        count_if(F.col("new_product")).alias("total_products"),
        count_if(F.col("new_seller")).alias("total_sellers"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.sum(F.col("price") + F.col("freight_value")).alias("total_order_value"),
    )


def payment_rollup(payments_raw: DataFrame) -> DataFrame:
    """Per order: distinct cleaned payment types (count and sorted list), installments, paid."""
    p = clean_payments(payments_raw.repartition("order_id")).dropDuplicates(["order_id", "payment_sequential"])
    types = F.array_sort(F.collect_set("payment_type"))
    return (
        p.groupBy("order_id")
        .agg(
            types.alias("_types"),
            F.max("payment_installments").alias("max_installments"),
            F.sum("payment_value").alias("total_payment_value"),
        )
        .select(
            "order_id",
            F.size("_types").cast("bigint").alias("payment_methods_count"),
            "max_installments",
            "total_payment_value",
            F.when(F.size("_types") > 0, F.array_join("_types", ", ")).alias("payment_types"),
        )
    )


def review_rollup(reviews_raw: DataFrame) -> DataFrame:
    """Per order: mean score, the kindest sentiment and whether any review has a comment."""
    return (
        distinct_reviews(reviews_raw)
        .groupBy("order_id")
        .agg(
            F.avg("review_score").cast("double").alias("review_score"),
            F.max("review_sentiment").alias("review_sentiment"),
            F.max("has_comment").alias("has_review_comment"),
        )
    )


def build_fact_rows(
    orders: DataFrame, items_raw: DataFrame, payments_raw: DataFrame, reviews_raw: DataFrame
) -> DataFrame:
    """Fact rows for the given cleaned, de-duplicated orders of known customers."""
    zero = F.lit(0)
    delay = F.col("delivery_delay_days")
    delivered = F.col("order_status") == "delivered"
    order_value = F.coalesce(F.col("total_order_value"), zero).cast(MONEY)
    paid = F.coalesce(F.col("total_payment_value"), zero).cast(MONEY)
    joined = (
        orders.join(item_rollup(items_raw), "order_id", "left")
        .join(payment_rollup(payments_raw), "order_id", "left")
        .join(review_rollup(reviews_raw), "order_id", "left")
    )
    return joined.select(
        surrogate_key("order_id").alias("order_key"),
        "order_id",
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        F.to_date("order_purchase_timestamp").alias("order_purchase_date"),
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "delivery_days",
        "delivery_delay_days",
        "is_delivered",
        F.coalesce("total_products", zero).cast("bigint").alias("total_products"),
        F.coalesce("total_sellers", zero).cast("bigint").alias("total_sellers"),
        F.coalesce("total_price", zero).cast(MONEY).alias("total_price"),
        F.coalesce("total_freight", zero).cast(MONEY).alias("total_freight"),
        order_value.alias("total_order_value"),
        F.coalesce("payment_methods_count", zero).cast("bigint").alias("payment_methods_count"),
        F.coalesce("max_installments", F.lit(1)).cast("bigint").alias("max_installments"),
        paid.alias("total_payment_value"),
        "payment_types",
        "review_score",
        "review_sentiment",
        "has_review_comment",
        (delivered & F.coalesce(delay <= 0, F.lit(False))).alias("is_on_time_delivery"),
        (delivered & F.coalesce(delay > 0, F.lit(False))).alias("is_late_delivery"),
        (F.abs(paid - order_value) > F.lit(PAYMENT_TOLERANCE).cast(MONEY)).alias("has_payment_mismatch"),
        "has_data_quality_issue",
    )


def known_customer_orders(orders_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Cleaned, de-duplicated orders whose customer exists (semi-join on the customer id)."""
    known = orders_raw.join(customers_raw.select("customer_id"), "customer_id", "left_semi")
    return distinct_orders(known)


def order_fact(
    orders_raw: DataFrame,
    customers_raw: DataFrame,
    items_raw: DataFrame,
    payments_raw: DataFrame,
    reviews_raw: DataFrame,
) -> DataFrame:
    """One row per order of a known customer with item, payment and review roll-ups."""
    orders = known_customer_orders(orders_raw, customers_raw)
    return build_fact_rows(orders, items_raw, payments_raw, reviews_raw)
