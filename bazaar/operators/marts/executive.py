"""Quarterly executive summary with a six-part business health score.

Six quarterly aggregates are computed separately and left-joined to the list of quarters. Each is
already reduced to one row per quarter before the join, so the joins and the growth window run on
a few dozen rows whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.expressions import (
    MONEY,
    count_if,
    growth_pct,
    ladder,
    pct,
    quarter_start,
    ratio,
    round_half_away,
)

SALES_EXCLUDED = ("canceled", "unavailable")


def executive_summary(
    fact: DataFrame,
    dim_customer: DataFrame,
    items: DataFrame,
    dim_product: DataFrame,
    quarterly: DataFrame,
    churn: DataFrame,
    exclude_statuses: Sequence[str] = SALES_EXCLUDED,
) -> DataFrame:
    """Per quarter: revenue, growth, retention, churn, concentration, satisfaction and health.

    Geographic concentration is the share of the quarter's top (state, city) group; category
    revenue credits an order's whole value to the category of each of its items.
    """
    q = quarter_start("order_purchase_date")
    sales = fact.filter(~F.col("order_status").isin(*exclude_statuses)).withColumn("quarter_start", q)

    quarters = sales.select("quarter_start").distinct()
    revenue = sales.groupBy("quarter_start").agg(
        F.sum("total_order_value").cast(MONEY).alias("total_revenue"),
        F.avg("total_order_value").cast("double").alias("avg_order_value"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("total_products").cast("bigint").alias("total_products_sold"),
        F.avg("total_products").alias("avg_products_per_order"),
    ).withColumn("revenue_per_customer", ratio("total_revenue", "unique_customers"))

    age = F.col("quarters_since_cohort")
    retention = quarterly.groupBy(F.col("cohort_quarter_start").alias("quarter_start")).agg(
        F.avg(F.when(age == 1, F.col("retention_rate_pct"))).alias("quarterly_retention_rate_pct"),
        F.sum(F.when(age == 0, F.col("cohort_size"))).cast("bigint").alias("new_customers_acquired"),
        F.avg(F.when(age == 4, F.col("ltv_to_date"))).alias("avg_ltv_after_4_quarters"),
    )

    churned = churn.groupBy(quarter_start("last_order_date").alias("quarter_start")).agg(
        count_if(F.col("churn_status") == "Churned").alias("churned_customers"),
        count_if(F.col("churn_risk_segment") == "Critical Risk").alias("critical_risk_customers"),
        count_if(F.col("churn_risk_segment") == "High Risk").alias("high_risk_customers"),
        F.avg("churn_risk_score").alias("avg_churn_risk_score"),
    )

    places = (
        sales.select("quarter_start", "customer_id", "total_order_value")
        .join(dim_customer.select("customer_id", "customer_state", "customer_city"), "customer_id")
        .groupBy("quarter_start", "customer_state", "customer_city")
        .agg(F.sum("total_order_value").alias("revenue"))
    )
    geography = places.groupBy("quarter_start").agg(
        F.count_distinct("customer_state").alias("active_states"),
        F.count_distinct("customer_city").alias("active_cities"),
        pct(F.max("revenue"), F.sum("revenue")).alias("_top_place_pct"),
    )

    cats = (
        sales.select("quarter_start", "order_id", "total_order_value")
        .join(items.select("order_id", "product_id"), "order_id")
        .join(dim_product.select("product_id", "product_category_name_en"), "product_id")
        .groupBy("quarter_start", "product_category_name_en")
        .agg(F.sum("total_order_value").alias("category_revenue"))
    )
    categories = cats.groupBy("quarter_start").agg(
        F.count_distinct("product_category_name_en").alias("active_categories"),
        pct(F.max("category_revenue"), F.sum("category_revenue")).alias("_top_category_pct"),
    )

    n = F.count(F.lit(1))
    satisfaction = fact.groupBy(q.alias("quarter_start")).agg(
        F.avg("review_score").alias("_avg_review_score"),
        pct(count_if(F.col("review_score") >= 4), n).alias("_positive_review_pct"),
        F.avg("delivery_days").alias("_avg_delivery_days"),
        pct(count_if(F.col("is_on_time_delivery")), n).alias("_on_time_pct"),
        pct(count_if(F.col("order_status") == "canceled"), n).alias("_cancel_pct"),
    )

    joined = (
        quarters.join(revenue, "quarter_start", "left")
        .join(retention, "quarter_start", "left")
        .join(churned, "quarter_start", "left")
        .join(geography, "quarter_start", "left")
        .join(categories, "quarter_start", "left")
        .join(satisfaction, "quarter_start", "left")
    )
    # A single ordered window over one row per quarter.
    w = Window.orderBy("quarter_start")
    rev_growth = growth_pct("total_revenue", F.lag("total_revenue").over(w))
    with_growth = joined.withColumn("_rev_growth", rev_growth).withColumn(
        "_cust_growth", growth_pct("unique_customers", F.lag("unique_customers").over(w))
    )
    g, ret = F.col("_rev_growth"), F.col("quarterly_retention_rate_pct")
    sc, geo, cat, ot = (
        F.col("_avg_review_score"),
        F.col("_top_place_pct"),
        F.col("_top_category_pct"),
        F.col("_on_time_pct"),
    )
    health = (
        ladder([(g >= 20, 20), (g >= 10, 15), (g >= 5, 10)], 5)
        + ladder([(ret >= 50, 25), (ret >= 40, 20), (ret >= 30, 15)], 10)
        + ladder([(sc >= 4.5, 20), (sc >= 4.0, 15), (sc >= 3.5, 10)], 5)
        + ladder([(geo < 30, 15), (geo < 40, 12), (geo < 50, 8)], 5)
        + ladder([(cat < 20, 10), (cat < 30, 7)], 5)
        + ladder([(ot >= 90, 10), (ot >= 80, 7), (ot >= 70, 5)], 3)
    )
    qs = F.col("quarter_start")
    return with_growth.select(
        "quarter_start",
        F.concat(F.year(qs).cast("string"), F.lit("-Q"), F.quarter(qs).cast("string")).alias("quarter_label"),
        F.year(qs).alias("year"),
        F.quarter(qs).alias("quarter"),
        "total_revenue",
        "avg_order_value",
        "total_orders",
        "unique_customers",
        "revenue_per_customer",
        "total_products_sold",
        "avg_products_per_order",
        round_half_away("_rev_growth").alias("revenue_growth_qoq_pct"),
        round_half_away("_cust_growth").alias("customer_growth_qoq_pct"),
        "quarterly_retention_rate_pct",
        "new_customers_acquired",
        "avg_ltv_after_4_quarters",
        "churned_customers",
        "critical_risk_customers",
        "high_risk_customers",
        "avg_churn_risk_score",
        "active_states",
        "active_cities",
        round_half_away(geo).alias("geographic_concentration_pct"),
        "active_categories",
        round_half_away(cat).alias("category_concentration_pct"),
        round_half_away(sc).alias("avg_review_score"),
        round_half_away("_positive_review_pct").alias("positive_review_pct"),
        round_half_away("_avg_delivery_days", 1).alias("avg_delivery_days"),
        round_half_away(ot).alias("on_time_delivery_pct"),
        round_half_away("_cancel_pct").alias("cancellation_rate_pct"),
        health.cast("int").alias("strategic_health_score"),
    )
