"""Rule-based churn risk per customer account, as of a given date.

One conditional aggregate per account builds the recency / frequency / spend features; six rule
signals are then weighted into a score. The score is kept in integer hundredths so that its
cut-offs compare exactly, and computed once as a column rather than repeated in every ladder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import MONEY, count_if, ladder, pct

# Signal weights in percent; they add up to 100.
SIGNAL_WEIGHTS = {
    "recency_risk_score": 35,
    "engagement_risk_score": 20,
    "spend_risk_score": 20,
    "satisfaction_risk_score": 15,
    "service_risk_score": 5,
    "cancellation_risk_score": 5,
}
RECENT_DAYS = 90
PREVIOUS_DAYS = 180


def _as_date(as_of: str | _dt.date | Column) -> Column:
    return as_of if isinstance(as_of, Column) else F.to_date(F.lit(str(as_of)))


def churn_features(fact: DataFrame, as_of: str | _dt.date | Column) -> DataFrame:
    """Per account with an order: recency, frequency, spend, satisfaction and service features."""
    today = _as_date(as_of)
    d = F.col("order_purchase_date")
    recent = d >= F.date_sub(today, RECENT_DAYS)
    previous = (d >= F.date_sub(today, PREVIOUS_DAYS)) & (d < F.date_sub(today, RECENT_DAYS))
    value = F.col("total_order_value")
    agg = fact.groupBy("customer_id").agg(
        F.max(d).alias("last_order_date"),
        F.min(d).alias("first_order_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(value).cast(MONEY).alias("total_revenue"),
        F.avg(value).cast("double").alias("avg_order_value"),
        F.coalesce(F.sum(F.when(recent, value)), F.lit(0)).cast(MONEY).alias("revenue_last_90_days"),
        count_if(recent).alias("orders_last_90_days"),
        F.coalesce(F.sum(F.when(previous, value)), F.lit(0)).cast(MONEY).alias("revenue_previous_90_days"),
        count_if(previous).alias("orders_previous_90_days"),
        F.avg("review_score").alias("avg_review_score"),
        count_if(F.col("review_score") <= 2).alias("negative_reviews"),
        count_if(F.col("is_late_delivery")).alias("late_deliveries"),
        count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
    )
    lifetime = F.datediff(today, F.col("first_order_date"))
    return agg.select(
        "*",
        F.datediff(today, F.col("last_order_date")).cast("bigint").alias("days_since_last_order"),
        lifetime.cast("bigint").alias("customer_lifetime_days"),
        F.try_divide(F.col("total_orders").cast("double"), lifetime.cast("double") / 30.0).alias(
            "avg_orders_per_month"
        ),
        pct("late_deliveries", "total_orders").alias("late_delivery_rate_pct"),
        pct("canceled_orders", "total_orders").alias("cancellation_rate_pct"),
    )


def churn_signals(features: DataFrame) -> DataFrame:
    days = F.col("days_since_last_order")
    o_now, o_prev = F.col("orders_last_90_days"), F.col("orders_previous_90_days")
    r_now, r_prev = F.col("revenue_last_90_days"), F.col("revenue_previous_90_days")
    score, late, cancel = F.col("avg_review_score"), F.col("late_delivery_rate_pct"), F.col("cancellation_rate_pct")
    return features.select(
        "*",
        ladder([(days > 180, 100), (days > 120, 80), (days > 90, 60), (days > 60, 40), (days > 30, 20)], 0).alias(
            "recency_risk_score"
        ),
        ladder([((o_now == 0) & (o_prev > 0), 100), (o_now < o_prev, 60), (o_now == o_prev, 30)], 0).alias(
            "engagement_risk_score"
        ),
        ladder([((r_now == 0) & (r_prev > 0), 100), (r_now < r_prev * 0.5, 70), (r_now < r_prev, 40)], 0).alias(
            "spend_risk_score"
        ),
        ladder([(score < 2.5, 80), (score < 3.5, 50), (score < 4.0, 20)], 0).alias("satisfaction_risk_score"),
        ladder([(late > 50, 70), (late > 30, 40), (late > 15, 20)], 0).alias("service_risk_score"),
        ladder([(cancel > 20, 60), (cancel > 10, 30)], 0).alias("cancellation_risk_score"),
    )


def churn_risk(dim_customer: DataFrame, fact: DataFrame, as_of: str | _dt.date | Column) -> DataFrame:
    """Churn score, probability, status, risk segment, value tier, priority and action per account."""
    signals = churn_signals(churn_features(fact, as_of))
    hundredths = None
    for name, weight in SIGNAL_WEIGHTS.items():
        term = F.col(name) * F.lit(weight)
        hundredths = term if hundredths is None else hundredths + term
    scored = signals.withColumn("_score100", hundredths.cast("bigint"))
    s100 = F.col("_score100")
    days, revenue, orders = F.col("days_since_last_order"), F.col("total_revenue"), F.col("total_orders")
    out = scored.select(
        "*",
        (s100.cast("decimal(10,2)") / 100).cast("double").alias("churn_risk_score"),
        (s100.cast("decimal(10,4)") / 10000).cast("decimal(10,3)").cast("double").alias("churn_probability"),
        ladder([(days > 180, "Churned"), (days > 90, "At Risk"), (days > 60, "Declining")], "Active").alias(
            "churn_status"
        ),
        ladder(
            [(s100 >= 8000, "Critical Risk"), (s100 >= 6000, "High Risk"), (s100 >= 4000, "Medium Risk"),
             (s100 >= 2000, "Low Risk")],
            "Healthy",
        ).alias("churn_risk_segment"),
        ladder(
            [((revenue >= 1000) & (orders >= 5), "VIP"), ((revenue >= 500) & (orders >= 3), "High Value"),
             (revenue >= 200, "Medium Value")],
            "Low Value",
        ).alias("customer_value_tier"),
        ladder(
            [((s100 >= 6000) & (revenue >= 500), "URGENT: High-value at risk"),
             (s100 >= 6000, "High: At risk customer"),
             ((s100 >= 4000) & (revenue >= 300), "Medium: Monitor closely")],
            "Low: Standard monitoring",
        ).alias("retention_priority"),
        ladder(
            [(days > 180, "Win-back campaign"),
             ((days > 90) & (F.col("negative_reviews") > 0), "Satisfaction recovery"),
             ((days > 90) & (F.col("avg_order_value") < 100), "Incentive offer"),
             ((days > 60) & (orders == 1), "Second purchase campaign"),
             (days > 60, "Re-engagement email")],
            "Standard nurture",
        ).alias("recommended_action"),
    ).drop("_score100")
    customers = dim_customer.select(
        "customer_key", "customer_id", "customer_state", "customer_city", "customer_segment"
    )
    return customers.join(out, "customer_id").select(
        "customer_key",
        "customer_id",
        "customer_state",
        "customer_city",
        "customer_segment",
        "last_order_date",
        "days_since_last_order",
        "first_order_date",
        "customer_lifetime_days",
        "total_orders",
        "avg_orders_per_month",
        "total_revenue",
        "avg_order_value",
        "revenue_last_90_days",
        "orders_last_90_days",
        "revenue_previous_90_days",
        "orders_previous_90_days",
        "avg_review_score",
        "negative_reviews",
        "late_deliveries",
        "late_delivery_rate_pct",
        "canceled_orders",
        "cancellation_rate_pct",
        *SIGNAL_WEIGHTS,
        "churn_risk_score",
        "churn_probability",
        "churn_status",
        "churn_risk_segment",
        "customer_value_tier",
        "retention_priority",
        "recommended_action",
    )

