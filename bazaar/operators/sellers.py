"""How sellers do from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import MONEY, count_if, month_start


def seller_scorecard(fact: DataFrame, items_raw: DataFrame) -> DataFrame:
    """Per seller and month of purchase: orders, items, revenue, late dispatches and deliveries, reviews.

    Every order with an item of the seller counts fully and once, whatever its status; only revenue leaves
    canceled orders out. Items are dispatched late if the carrier got them after their limit. Percentages
    are over what can be judged, and null if nothing can.
    """
    orders = fact.select(
        "order_id", "order_status", month_start("order_purchase_date").alias("month_date"), "order_delivered_carrier_date",
        "is_on_time_delivery", "is_late_delivery", "review_score",
    )
    sent, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    canceled = F.col("order_status") == "canceled"
    of_order = (
        items_raw.select("order_id", "seller_id", "price", "shipping_limit_date").join(orders, "order_id")
        .groupBy("order_id", "seller_id", "month_date")
        .agg(
            F.count("*").alias("items"),
            F.sum(F.when(~canceled, F.col("price"))).alias("revenue"),
            F.count(F.when(limit.isNotNull(), sent)).alias("dispatched"),
            count_if(sent > limit).alias("late_dispatches"),
            F.first(canceled).alias("canceled"),
            F.first("is_on_time_delivery").alias("on_time"),
            F.first("is_late_delivery").alias("late"),
            F.first("review_score").alias("review_score"),
        )
    )

    def pct(part, whole):
        return (F.try_divide(F.lit(100.0) * part, whole)).cast("double")

    judged = count_if(F.col("on_time") | F.col("late"))
    return of_order.groupBy("seller_id", "month_date").agg(
        F.count("*").alias("total_orders"),
        F.sum("items").alias("total_items_sold"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        pct(F.sum("late_dispatches"), F.sum("dispatched")).alias("late_dispatch_pct"),
        pct(count_if(F.col("late")), judged).alias("late_delivery_pct"),
        pct(count_if(F.col("canceled")), F.count("*")).alias("cancellation_rate_pct"),
        F.avg("review_score").alias("avg_review_score"),
    )
