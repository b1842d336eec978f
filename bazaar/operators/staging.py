"""Row-for-row cleaning of the raw tables.

Every operator here is a single projection: no row is dropped, repeats stay, and every flag is
forced non-NULL. They stay lazy; Catalyst inlines them into whatever reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import flag, trim_ws, whole_days

# Thresholds of the review sentiment label: score >= 4 positive, = 3 neutral, else negative.
POSITIVE_MIN_SCORE = 4
NEUTRAL_SCORE = 3


def clean_orders(orders_raw: DataFrame) -> DataFrame:
    """Add whole delivery days, delay days against the estimate and two status flags."""
    delivered_at = F.col("order_delivered_customer_date")
    return orders_raw.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        whole_days("order_purchase_timestamp", delivered_at).cast("bigint").alias("delivery_days"),
        whole_days("order_estimated_delivery_date", delivered_at).cast("bigint").alias("delivery_delay_days"),
        delivered_at.isNotNull().alias("is_delivered"),
        flag((F.col("order_status") == "delivered") & delivered_at.isNull()).alias("has_data_quality_issue"),
    )


def _clean_location(df: DataFrame, prefix: str, key_cols: list[str]) -> DataFrame:
    city, state = F.col(f"{prefix}_city"), F.col(f"{prefix}_state")
    return df.select(
        *key_cols,
        F.col(f"{prefix}_zip_code_prefix").cast("string").alias(f"{prefix}_zip_code_prefix"),
        F.lower(trim_ws(city)).alias(f"{prefix}_city"),
        F.upper(trim_ws(state)).alias(f"{prefix}_state"),
        (city.isNull() | state.isNull()).alias("has_missing_location"),
    )


def clean_customers(customers_raw: DataFrame) -> DataFrame:
    """Trim and lower-case the city, trim and upper-case the state, flag a missing one."""
    return _clean_location(customers_raw, "customer", ["customer_id", "customer_unique_id"])


def clean_sellers(sellers_raw: DataFrame) -> DataFrame:
    """The customer location rules applied to sellers."""
    return _clean_location(sellers_raw, "seller", ["seller_id"])


def _any_null(cols: list[str]):
    out = F.col(cols[0]).isNull()
    for c in cols[1:]:
        out = out | F.col(c).isNull()
    return out


def clean_products(products_raw: DataFrame) -> DataFrame:
    """Fix the misspelt length columns, add volume and the category/dimension flags."""
    cat = F.col("product_category_name")
    dims = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
    return products_raw.select(
        "product_id",
        cat.alias("product_category_name_pt"),
        F.coalesce(cat, F.lit("uncategorized")).alias("product_category_name_en"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        *dims,
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias(
            "product_volume_cm3"
        ),
        cat.isNull().alias("has_missing_category"),
        _any_null(dims).alias("has_missing_dimensions"),
    )


def clean_order_items(items_raw: DataFrame) -> DataFrame:
    """Add ``total_item_value`` (price + freight) and a negative-value flag."""
    price, freight = F.col("price"), F.col("freight_value")
    return items_raw.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        (price + freight).cast("decimal(18,2)").alias("total_item_value"),
        (flag(price < 0) | flag(freight < 0)).alias("has_negative_values"),
    )


def clean_payments(payments_raw: DataFrame) -> DataFrame:
    """Normalise the payment type text and flag negative values and installments below 1."""
    return payments_raw.select(
        "order_id",
        "payment_sequential",
        F.lower(trim_ws("payment_type")).alias("payment_type"),
        "payment_installments",
        "payment_value",
        flag(F.col("payment_value") < 0).alias("has_negative_value"),
        flag(F.col("payment_installments") < 1).alias("has_invalid_installments"),
    )


def review_sentiment(score: str = "review_score"):
    s = F.col(score)
    return (
        F.when(s >= POSITIVE_MIN_SCORE, F.lit("positive"))
        .when(s == NEUTRAL_SCORE, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )


def clean_reviews(reviews_raw: DataFrame) -> DataFrame:
    """Add the sentiment label, comment length in characters and two flags."""
    msg, score = F.col("review_comment_message"), F.col("review_score")
    return reviews_raw.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        review_sentiment().alias("review_sentiment"),
        F.coalesce(F.char_length(msg), F.lit(0)).cast("bigint").alias("comment_length"),
        flag(msg.isNotNull() & (msg != "")).alias("has_comment"),
        flag((score < 1) | (score > 5)).alias("has_invalid_score"),
    )
