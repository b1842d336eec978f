"""Cohort, retention and unit-economics marts.

Each account's cohort is found with one ``groupBy(customer_id)`` and joined back, instead of a
window partitioned by customer: the aggregate combines map-side, so an account with a very large
number of orders never lands whole in one task. Windows are used only on already aggregated rows
(cohort x state x age), whose size is bounded by the number of months or quarters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.expressions import (
    MONEY,
    count_if,
    ladder,
    month_start,
    months_between_starts,
    pct,
    quarter_start,
    quarters_between_starts,
    ratio,
    round_half_away,
)

# Placeholder customer acquisition cost per state group; every other state costs the default.
CAC_BY_STATE = {
    "SP": 60.0, "RJ": 60.0, "MG": 60.0,
    "PR": 50.0, "SC": 50.0, "RS": 50.0,
}
DEFAULT_CAC = 40.0
GROSS_MARGIN = 0.45


def _active_orders(fact: DataFrame, exclude_statuses: Sequence[str]) -> DataFrame:
    return fact.filter(~F.col("order_status").isin(*exclude_statuses))


def customer_cohorts(
    dim_customer: DataFrame, fact: DataFrame, exclude_statuses: Sequence[str] = ("canceled",)
) -> DataFrame:
    """Size, segment mix, lifetime value and first-month value per first-order month and state.

    Segment counts are taken over (account, order) pairs, so they count orders and the shares
    can exceed 100.
    """
    f = _active_orders(fact, exclude_statuses)
    cohorts = f.groupBy("customer_id").agg(month_start(F.min("order_purchase_timestamp")).alias("cohort_month"))
    pairs = f.join(cohorts, "customer_id").join(
        dim_customer.select("customer_id", "customer_state", "customer_segment"), "customer_id"
    )
    first_month = month_start("order_purchase_timestamp") == F.col("cohort_month")
    seg = F.col("customer_segment")
    agg = pairs.groupBy("cohort_month", "customer_state").agg(
        F.count_distinct("customer_id").alias("cohort_size"),
        count_if(seg == "loyal").alias("loyal_customers"),
        count_if(seg == "repeat").alias("repeat_customers"),
        count_if(seg == "one_time").alias("one_time_customers"),
        # Fact rows are unique per order, so plain counts are distinct order counts.
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_order_value").cast(MONEY).alias("total_revenue"),
        F.avg("total_order_value").cast("double").alias("avg_order_value"),
        F.coalesce(F.sum(F.when(first_month, F.col("total_order_value"))), F.lit(0)).cast(MONEY).alias(
            "first_month_revenue"
        ),
        count_if(first_month).alias("first_month_orders"),
        F.avg("review_score").alias("avg_review_score"),
        count_if(F.col("review_sentiment") == "positive").alias("positive_reviews"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        count_if(F.col("is_on_time_delivery")).alias("on_time_deliveries"),
        count_if(F.col("is_delivered")).alias("delivered_orders"),
    )
    size = F.col("cohort_size")
    return agg.select(
        "cohort_month",
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month_name"),
        "customer_state",
        "cohort_size",
        "loyal_customers",
        "repeat_customers",
        "one_time_customers",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "first_month_revenue",
        "first_month_orders",
        "avg_review_score",
        "positive_reviews",
        "avg_delivery_days",
        "on_time_deliveries",
        "delivered_orders",
        round_half_away(ratio("total_revenue", size)).alias("customer_ltv"),
        round_half_away(ratio("total_orders", size)).alias("avg_orders_per_customer"),
        round_half_away(ratio("first_month_revenue", size)).alias("revenue_per_customer_first_month"),
        round_half_away(ratio("first_month_orders", size)).alias("orders_per_customer_first_month"),
        round_half_away(pct("loyal_customers", size)).alias("loyal_pct"),
        round_half_away(pct("repeat_customers", size)).alias("repeat_pct"),
        round_half_away(pct("one_time_customers", size)).alias("one_time_pct"),
        round_half_away(pct("on_time_deliveries", "delivered_orders")).alias("on_time_delivery_pct"),
        round_half_away(pct("positive_reviews", "total_orders")).alias("positive_review_pct"),
    )


def retention_monthly(
    dim_customer: DataFrame, fact: DataFrame, exclude_statuses: Sequence[str] = ("canceled",)
) -> DataFrame:
    """Monthly retention triangle per cohort month, activity month and state.

    Orders are first rolled up per account and month, so averages are per active account.
    """
    f = _active_orders(fact, exclude_statuses).withColumn("activity_month", month_start("order_purchase_timestamp"))
    per_month = f.groupBy("customer_id", "activity_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_value").alias("revenue"),
        F.avg("review_score").alias("review_score"),
    )
    cohorts = per_month.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    rows = per_month.join(cohorts, "customer_id").join(
        dim_customer.select("customer_id", "customer_state"), "customer_id"
    )
    agg = rows.groupBy("cohort_month", "activity_month", "customer_state").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.avg("revenue").cast("double").alias("avg_revenue_per_customer"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.avg("orders").alias("avg_orders_per_customer"),
        F.avg("review_score").alias("avg_review_score"),
    )
    group = Window.partitionBy("cohort_month", "customer_state")
    ordered = group.orderBy("activity_month")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    age = months_between_starts("activity_month", "cohort_month")
    size = F.max(F.when(age == 0, F.col("active_customers"))).over(group)
    return agg.select(
        "cohort_month",
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month_name"),
        "activity_month",
        F.date_format("activity_month", "yyyy-MM").alias("activity_month_name"),
        "customer_state",
        age.alias("months_since_cohort"),
        size.alias("cohort_size"),
        "active_customers",
        round_half_away(pct("active_customers", size)).alias("retention_rate_pct"),
        round_half_away(pct("active_customers", F.lag("active_customers").over(ordered))).alias("mom_retention_pct"),
        "total_revenue",
        "avg_revenue_per_customer",
        F.sum("total_revenue").over(running).cast(MONEY).alias("cumulative_revenue"),
        "total_orders",
        "avg_orders_per_customer",
        F.sum("total_orders").over(running).cast("bigint").alias("cumulative_orders"),
        "avg_review_score",
    )


def retention_quarterly(
    dim_customer: DataFrame,
    fact: DataFrame,
    exclude_statuses: Sequence[str] = ("canceled", "unavailable"),
) -> DataFrame:
    """Quarterly repeat rate and lifetime value to date per cohort quarter, state and city.

    ``first_order_value`` is the account's smallest order in scope. Accounts whose state or city
    is missing drop out of the result.
    """
    f = _active_orders(fact, exclude_statuses)
    accounts = (
        f.groupBy("customer_id")
        .agg(
            quarter_start(F.min("order_purchase_timestamp")).alias("cohort_quarter_start"),
            F.min("total_order_value").alias("first_order_value"),
        )
        .join(
            dim_customer.select("customer_id", "customer_state", "customer_city", "customer_segment"),
            "customer_id",
        )
    )
    keys = ["cohort_quarter_start", "customer_state", "customer_city"]
    seg = F.col("customer_segment")
    cohort_stats = accounts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        count_if(seg == "loyal").alias("loyal_customers_at_cohort"),
        count_if(seg == "repeat").alias("repeat_customers_at_cohort"),
        count_if(seg == "one_time").alias("one_time_customers_at_cohort"),
        F.avg("first_order_value").cast("double").alias("avg_first_order_value"),
        F.sum("first_order_value").cast(MONEY).alias("total_first_order_revenue"),
    )
    activity = (
        f.select("customer_id", "order_purchase_timestamp", "total_order_value")
        .join(accounts.select("customer_id", *keys), "customer_id")
        .filter(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull())
        .withColumn(
            "quarters_since_cohort",
            quarters_between_starts(F.to_date("order_purchase_timestamp"), "cohort_quarter_start"),
        )
        .groupBy(*keys, "quarters_since_cohort")
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_order_value").cast(MONEY).alias("total_revenue"),
            F.avg("total_order_value").cast("double").alias("avg_order_value"),
        )
    )
    running = (
        Window.partitionBy(*keys).orderBy("quarters_since_cohort").rowsBetween(Window.unboundedPreceding, 0)
    )
    cum_rev = F.sum("total_revenue").over(running).cast(MONEY)
    joined = activity.join(cohort_stats, keys).withColumn("cumulative_revenue", cum_rev)
    return joined.select(
        "cohort_quarter_start",
        F.concat(
            F.year("cohort_quarter_start").cast("string"), F.lit("-Q"), F.quarter("cohort_quarter_start").cast("string")
        ).alias("cohort_quarter_label"),
        "customer_state",
        "customer_city",
        "quarters_since_cohort",
        "cohort_size",
        "loyal_customers_at_cohort",
        "repeat_customers_at_cohort",
        "one_time_customers_at_cohort",
        "active_customers",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        ratio("total_orders", "active_customers").alias("avg_orders_per_customer"),
        round_half_away(pct("active_customers", "cohort_size")).alias("retention_rate_pct"),
        "cumulative_revenue",
        F.sum("total_orders").over(running).cast("bigint").alias("cumulative_orders"),
        round_half_away(ratio("cumulative_revenue", "cohort_size")).alias("ltv_to_date"),
        "avg_first_order_value",
        "total_first_order_revenue",
    )


def acquisition_cost(state_col: str = "customer_state"):
    """Placeholder acquisition cost of a state, as a literal lookup (no join)."""
    s = F.col(state_col)
    groups: dict[float, list[str]] = {}
    for state, cost in CAC_BY_STATE.items():
        groups.setdefault(cost, []).append(state)
    return ladder([(s.isin(*states), cost) for cost, states in groups.items()], DEFAULT_CAC).cast("double")


def unit_economics(quarterly: DataFrame, margin: float = GROSS_MARGIN) -> DataFrame:
    """Lifetime value against acquisition cost on the quarterly retention grain.

    ``payback_quarter`` is set on the row where the cohort first turns paid back compared with its
    previous row, so a cohort paid back in its first row is never marked.
    """
    keys = ["cohort_quarter_start", "customer_state", "customer_city"]
    w = Window.partitionBy(*keys).orderBy("quarters_since_cohort")
    ltv, cac = F.col("ltv_to_date"), F.col("cac")
    base = quarterly.select(
        *keys,
        "quarters_since_cohort",
        "cohort_size",
        "ltv_to_date",
        "cumulative_revenue",
        "retention_rate_pct",
        acquisition_cost().alias("cac"),
    )
    gross = F.col("cumulative_revenue").cast("double") * F.lit(margin)
    paid = (ltv >= cac).alias("has_paid_back_cac")
    withcols = base.select(
        "*",
        round_half_away(ltv - cac).alias("customer_profit"),
        round_half_away(ratio(ltv, cac)).alias("ltv_cac_ratio"),
        paid,
        round_half_away(gross).alias("estimated_gross_profit"),
        round_half_away(gross - cac).alias("contribution_margin_per_customer"),
    )
    ratio_c, ret = F.col("ltv_cac_ratio"), F.col("retention_rate_pct")
    paid_c = F.col("has_paid_back_cac")
    health = ladder(
        [
            ((ratio_c >= 4) & (ret >= 50), 90),
            ((ratio_c >= 3) & (ret >= 40), 75),
            ((ratio_c >= 2) & (ret >= 30), 60),
            ((ratio_c >= 1.5) & (ret >= 20), 45),
            (ratio_c >= 1, 30),
        ],
        15,
    ).cast("int")
    status = ladder(
        [
            (ratio_c < 1, "CRITICAL: Not recovering CAC"),
            (ratio_c < 2, "WARNING: Low margins"),
            (ratio_c < 3, "ACCEPTABLE: Room for improvement"),
            (ratio_c < 4, "GOOD: Healthy unit economics"),
        ],
        "EXCELLENT: Strong unit economics",
    )
    return withcols.select(
        *keys,
        "quarters_since_cohort",
        "cohort_size",
        "ltv_to_date",
        "cumulative_revenue",
        "retention_rate_pct",
        "cac",
        "customer_profit",
        "ltv_cac_ratio",
        "has_paid_back_cac",
        "estimated_gross_profit",
        "contribution_margin_per_customer",
        F.when(paid_c & ~F.lag(paid_c).over(w), F.col("quarters_since_cohort")).cast("bigint").alias("payback_quarter"),
        health.alias("cohort_health_score"),
        status.alias("unit_economics_status"),
    )
