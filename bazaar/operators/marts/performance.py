"""Product, category and geographic performance marts.

Shares of a grand total use a one-row totals frame joined on a constant key (a broadcast of a
frame proven to hold one row) instead of an unpartitioned window, which would pull every group
into a single task. Ranks over a whole table (categories, cities) run only after aggregation,
where the row count is bounded by the number of categories or cities, and every ordering ends
with the remaining key columns so ties are broken the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.expressions import (
    MONEY,
    count_if,
    growth_pct,
    is_first,
    ladder,
    month_start,
    pct,
    ratio,
    round_half_away,
)
from bazaar.operators.running import with_running_sums
from bazaar.operators.staging import clean_products
from bazaar.operators.warehouse import distinct_orders, distinct_reviews

# Weight classes in grams: < 500 light, < 2000 medium, < 10000 heavy, else (also NULL) very_heavy.
WEIGHT_CLASSES = ((500, "light"), (2000, "medium"), (10000, "heavy"))


def with_totals(df: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Attach grand totals of ``df`` as columns via a broadcast join of a one-row aggregate."""
    totals = df.agg(*[c.alias(n) for n, c in sums.items()]).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one").drop("_one")


def weight_class(weight: Column) -> Column:
    return ladder([(weight < n, name) for n, name in WEIGHT_CLASSES], "very_heavy")


def product_performance(
    fact: DataFrame,
    items: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    exclude_statuses: Sequence[str] = ("canceled",),
    product_order: Column | None = None,
) -> DataFrame:
    """Per product, purchase month, seller state and seller tier: sales, reviews, delivery, ranks.

    ``total_items_sold`` counts item lines, as each unit of a product has a line of its own. Products that
    are equal in rank follow each other by ``product_order``, which is their id if not given.
    """
    f = fact.filter(~F.col("order_status").isin(*exclude_statuses)).select(
        "order_id",
        "customer_id",
        "order_purchase_date",
        "review_score",
        "review_sentiment",
        "delivery_days",
        "is_on_time_delivery",
        "is_delivered",
    )
    it = items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
    )
    prod = dim_product.select(
        "product_id",
        F.col("product_category_name_en").alias("product_category"),
        "product_category_name_pt",
        "sales_tier",
        "product_weight_g",
        "product_volume_cm3",
    )
    sellers = dim_seller.select("seller_id", "seller_state", "seller_tier")
    # With all lines of a product in one place, its distinct counts need no shuffle of their own.
    # Items meet the sellers first, as they have fewer columns than the fact.
    lines = f.join(it.join(sellers, "seller_id", "left"), "order_id").repartition("product_id").join(prod, "product_id")
    sentiment = F.col("review_sentiment")
    keys = [
        "product_id",
        "product_category",
        "product_category_name_pt",
        "sales_tier",
        "product_weight_g",
        "product_volume_cm3",
        "seller_state",
        "seller_tier",
    ]
    lines = lines.withColumn("month_date", month_start("order_purchase_date"))
    lines = lines.withColumns({f"new_{v}": is_first(v, "month_date", *keys) for v in ("order_id", "customer_id", "seller_id")})
    agg = lines.groupBy("month_date", *keys).agg(
        count_if(F.col("new_order_id")).alias("total_orders"),
        count_if(F.col("new_customer_id")).alias("unique_customers"),
        count_if(F.col("new_seller_id")).alias("unique_sellers"),
        F.sum("total_item_value").cast(MONEY).alias("total_revenue"),
        F.avg("total_item_value").cast("double").alias("avg_item_value"),
        F.sum("price").cast(MONEY).alias("total_price"),
        F.sum("freight_value").cast(MONEY).alias("total_freight"),
        F.count(F.lit(1)).alias("total_items_sold"),
        ratio(F.count(F.lit(1)), count_if(F.col("new_order_id"))).cast("double").alias("avg_items_per_order"),
        F.avg("review_score").alias("avg_review_score"),
        count_if(sentiment == "positive").alias("positive_reviews"),
        count_if(sentiment == "neutral").alias("neutral_reviews"),
        count_if(sentiment == "negative").alias("negative_reviews"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        count_if(F.col("is_on_time_delivery")).alias("on_time_deliveries"),
        count_if(F.col("is_delivered")).alias("delivered_orders"),
    )
    by_id = F.col("product_id") if product_order is None else product_order
    tie = [by_id.asc(), F.col("seller_state").asc_nulls_first(), F.col("seller_tier").asc_nulls_first()]
    in_cat = Window.partitionBy("month_date", "product_category")
    per_product = Window.partitionBy("product_id").orderBy(
        F.col("month_date").asc(), F.col("seller_state").asc_nulls_first(), F.col("seller_tier").asc_nulls_first()
    )
    rev, orders = F.col("total_revenue"), F.col("total_orders")
    # Growth comes first, while all rows of a product are still in one place.
    agg = agg.withColumns({"_revenue_before": F.lag(rev).over(per_product), "_orders_before": F.lag(orders).over(per_product)})
    # A month holds every product that sold, so its ranks are made over several tasks.
    by_revenue = [rev.desc_nulls_last(), *tie]
    agg = with_running_sums(agg, ["month_date"], by_revenue, {"overall_revenue_rank": F.lit(1)})
    return agg.select(
        "month_date",
        F.year("month_date").alias("year"),
        F.month("month_date").alias("month"),
        F.date_format("month_date", "yyyy-MM").alias("month_name"),
        *keys,
        weight_class(F.col("product_weight_g")).alias("weight_category"),
        "total_orders",
        "unique_customers",
        "unique_sellers",
        "total_revenue",
        "avg_item_value",
        "total_price",
        "total_freight",
        "total_items_sold",
        "avg_items_per_order",
        "avg_review_score",
        "positive_reviews",
        "neutral_reviews",
        "negative_reviews",
        "avg_delivery_days",
        "on_time_deliveries",
        "delivered_orders",
        round_half_away(ratio(rev, "unique_customers")).alias("revenue_per_customer"),
        round_half_away(pct("total_freight", rev)).alias("freight_pct"),
        round_half_away(pct("positive_reviews", orders)).alias("positive_review_pct"),
        round_half_away(pct("negative_reviews", orders)).alias("negative_review_pct"),
        round_half_away(pct("on_time_deliveries", "delivered_orders")).alias("on_time_delivery_pct"),
        round_half_away(ratio("total_items_sold", orders)).alias("items_per_order"),
        F.row_number().over(in_cat.orderBy(rev.desc_nulls_last(), *tie)).alias("category_revenue_rank"),
        F.row_number().over(in_cat.orderBy(orders.desc(), *tie)).alias("category_orders_rank"),
        F.row_number()
        .over(in_cat.orderBy(F.col("avg_review_score").desc_nulls_last(), orders.desc(), *tie))
        .alias("category_rating_rank"),
        F.col("overall_revenue_rank").cast("int").alias("overall_revenue_rank"),
        round_half_away(growth_pct(rev, "_revenue_before")).alias("mom_revenue_growth_pct"),
        round_half_away(growth_pct(orders, "_orders_before")).alias("mom_orders_growth_pct"),
    )


def category_performance(
    items_raw: DataFrame,
    products_raw: DataFrame,
    orders_raw: DataFrame,
    reviews_raw: DataFrame,
    exclude_statuses: Sequence[str] = ("canceled", "unavailable"),
) -> DataFrame:
    """Per category: sales shares and ranks, review shares, tier, status, opportunity and risks.

    Sales use orders outside ``exclude_statuses``; reviews use every order. Review shares are over
    review-item pairs.
    """
    prod = clean_products(products_raw).select(
        "product_id", F.col("product_category_name_en").alias("category"), F.col("product_category_name_pt").alias(
            "category_pt"
        )
    )
    orders = distinct_orders(orders_raw).filter(~F.col("order_status").isin(*exclude_statuses))
    sales = (
        items_raw.select("order_id", "product_id", "seller_id", "price", "freight_value")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(prod, "product_id")
        .groupBy("category", "category_pt")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("product_id").alias("unique_products"),
            F.sum("price").cast(MONEY).alias("total_revenue"),
            F.sum("freight_value").cast(MONEY).alias("total_freight"),
            F.avg("price").cast("double").alias("avg_product_price"),
            F.avg("freight_value").cast("double").alias("avg_freight_per_item"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_distinct("seller_id").alias("unique_sellers"),
        )
    )
    score = F.col("review_score")
    reviews = (
        distinct_reviews(reviews_raw)
        .select("order_id", "review_id", "review_score")
        .join(items_raw.select("order_id", "product_id"), "order_id")
        .join(prod.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.avg(score).alias("avg_review_score"),
            F.count_distinct("review_id").alias("total_reviews"),
            pct(count_if(score >= 4), F.count(F.lit(1))).alias("positive_review_pct"),
            pct(count_if(score <= 2), F.count(F.lit(1))).alias("negative_review_pct"),
        )
    )
    joined = with_totals(
        sales.join(reviews, "category", "left"),
        {"_all_revenue": F.sum("total_revenue"), "_all_orders": F.sum("total_orders")},
    )
    m = joined.select(
        "*",
        round_half_away(pct("total_revenue", "_all_revenue")).alias("revenue_share_pct"),
        round_half_away(pct("total_orders", "_all_orders")).alias("order_share_pct"),
        round_half_away(ratio("total_orders", "unique_customers")).alias("orders_per_customer"),
        round_half_away(ratio("total_revenue", "unique_customers")).alias("revenue_per_customer"),
        round_half_away(ratio("unique_products", "unique_sellers")).alias("products_per_seller"),
    ).drop("_all_revenue", "_all_orders")
    share, score_c = F.col("revenue_share_pct"), F.col("avg_review_score")
    neg, posr = F.col("negative_review_pct"), F.col("positive_review_pct")
    w = Window.orderBy  # over at most one row per category
    tie = F.col("category").asc()
    return m.select(
        "*",
        F.row_number().over(w(F.col("total_revenue").desc(), tie)).alias("revenue_rank"),
        F.row_number().over(w(F.col("total_orders").desc(), tie)).alias("order_rank"),
        F.row_number().over(w(score_c.desc_nulls_last(), tie)).alias("satisfaction_rank"),
        ladder(
            [(share >= 10, "Core Category"), (share >= 5, "Growth Category"), (share >= 2, "Emerging Category")],
            "Niche Category",
        ).alias("strategic_tier"),
        ladder(
            [
                ((score_c >= 4.0) & (share >= 5), "Star Performer"),
                ((score_c >= 3.8) & (share >= 2), "Solid Performer"),
                ((score_c < 3.5) | (neg > 20), "Needs Improvement"),
                (share < 1, "Under Development"),
            ],
            "Stable",
        ).alias("performance_status"),
        ladder(
            [
                ((F.col("unique_customers") > 1000) & (F.col("orders_per_customer") < 1.5), "High Repeat Potential"),
                ((F.col("avg_product_price") < 50) & (F.col("revenue_per_customer") < 100), "Upsell Opportunity"),
                ((F.col("unique_sellers") < 5) & (F.col("total_orders") > 500), "Expand Seller Base"),
                ((posr > 80) & (share < 3), "Marketing Opportunity"),
            ],
            "Optimize Operations",
        ).alias("opportunity"),
        (F.col("unique_sellers") < 3).alias("supplier_concentration_risk"),
        F.coalesce(neg > 15, F.lit(False)).alias("quality_risk"),
        F.coalesce(F.col("avg_freight_per_item") > F.col("avg_product_price") * 0.3, F.lit(False)).alias(
            "logistics_risk"
        ),
    )


def geographic_performance(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Per customer state and city: shares, retention, delivery and review rates, ranks and labels.

    Accounts with a NULL state are left out, and cities are matched on (state, city), so a NULL
    city drops out of the join.
    """
    cust = dim_customer.filter(F.col("customer_state").isNotNull())
    seg = F.col("customer_segment")
    customers = cust.groupBy("customer_state", "customer_city").agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_if(seg == "loyal").alias("loyal_customers"),
        count_if(seg == "repeat").alias("repeat_customers"),
        count_if(seg == "one_time").alias("one_time_customers"),
    )
    n = F.count(F.lit(1))
    status = F.col("order_status")
    orders = (
        cust.select("customer_id", "customer_state", "customer_city")
        .join(fact, "customer_id")
        .groupBy("customer_state", "customer_city")
        .agg(
            n.alias("total_orders"),
            F.sum("total_order_value").cast(MONEY).alias("total_revenue"),
            F.avg("total_order_value").cast("double").alias("avg_order_value"),
            F.sum("total_products").cast("bigint").alias("total_products_sold"),
            F.avg("total_products").alias("avg_products_per_order"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            pct(count_if(F.col("is_on_time_delivery")), n).alias("on_time_delivery_pct"),
            pct(count_if(F.col("is_late_delivery")), n).alias("late_delivery_pct"),
            F.avg("review_score").alias("avg_review_score"),
            pct(count_if(F.col("review_score") >= 4), n).alias("positive_review_pct"),
            F.avg("payment_methods_count").alias("avg_payment_methods"),
            F.avg("max_installments").alias("avg_installments"),
            count_if(status == "delivered").alias("delivered_orders"),
            count_if(status == "canceled").alias("canceled_orders"),
            pct(count_if(status == "canceled"), n).alias("cancellation_rate_pct"),
        )
    )
    joined = orders.join(customers, ["customer_state", "customer_city"])
    joined = with_totals(
        joined,
        {
            "_rev": F.sum("total_revenue"),
            "_orders": F.sum("total_orders"),
            "_customers": F.sum("total_customers"),
        },
    )
    # Per-state revenue totals: one aggregate row per state joined back on the state key.
    state_rev = joined.groupBy("customer_state").agg(F.sum("total_revenue").alias("_state_rev"))
    joined = joined.join(state_rev, "customer_state")
    m = joined.select(
        "*",
        round_half_away(pct("total_revenue", "_rev")).alias("revenue_share_pct"),
        round_half_away(pct("total_orders", "_orders")).alias("order_share_pct"),
        round_half_away(pct("total_customers", "_customers")).alias("customer_share_pct"),
        round_half_away(pct("total_revenue", "_state_rev")).alias("city_share_of_state_revenue_pct"),
        round_half_away(pct(F.col("loyal_customers") + F.col("repeat_customers"), "total_customers")).alias(
            "retention_rate_pct"
        ),
        round_half_away(ratio("total_revenue", "total_customers")).alias("revenue_per_customer"),
        round_half_away(ratio("total_orders", "total_customers")).alias("orders_per_customer"),
    ).drop("_rev", "_orders", "_customers", "_state_rev")
    in_state = Window.partitionBy("customer_state")
    tie = F.col("customer_city").asc()
    rpc, size = F.col("revenue_per_customer"), F.col("total_customers")
    ret, ontime, score = F.col("retention_rate_pct"), F.col("on_time_delivery_pct"), F.col("avg_review_score")
    return m.select(
        "*",
        F.row_number().over(in_state.orderBy(F.col("total_revenue").desc(), tie)).alias("city_revenue_rank_in_state"),
        F.row_number().over(in_state.orderBy(size.desc(), tie)).alias("city_customer_rank_in_state"),
        F.row_number()
        .over(Window.orderBy(F.col("total_revenue").desc(), F.col("customer_state").asc(), tie))
        .alias("city_revenue_rank_overall"),
        ladder(
            [
                ((rpc < 100) & (size > 50), "High Potential"),
                ((rpc >= 200) & (size > 100), "Established"),
                ((rpc >= 150) & (size < 50), "Premium Niche"),
                ((rpc < 100) & (size < 50), "Developing"),
            ],
            "Mature",
        ).alias("market_maturity"),
        ladder(
            [
                ((ret > 50) & (ontime > 80) & (score > 4.0), "Expand Aggressively"),
                ((ret > 30) & (ontime > 70), "Expand Cautiously"),
                ((ret < 30) | (ontime < 60), "Fix Operations First"),
            ],
            "Monitor",
        ).alias("expansion_priority"),
        (F.col("cancellation_rate_pct") > 5).alias("high_cancellation_risk"),
        (F.col("late_delivery_pct") > 20).alias("delivery_risk"),
        F.coalesce(score < 3.5, F.lit(False)).alias("satisfaction_risk"),
    )
