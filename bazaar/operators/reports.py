"""Reporting queries over the star schema and the marts.

Each report is one lazy DataFrame, post-processing included; top-k reports end with
``orderBy(...).limit(k)``, which Spark plans as a distributed ``TakeOrderedAndProject``.
Every ordering ends with a unique key so ties break the same way on every run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.expressions import MONEY, count_if, ladder, month_start, pct, ratio, round_half_away, round_money
from bazaar.operators.marts.performance import with_totals

DELIVERED = "delivered"


def _delivered(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_status") == DELIVERED)


def _lit_date(d: str | _dt.date) -> Column:
    return F.to_date(F.lit(str(d)))


def executive_kpis(fact: DataFrame) -> DataFrame:
    """Headline figures over delivered orders."""
    return _delivered(fact).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        round_money(F.sum("total_order_value")).alias("total_revenue"),
        round_half_away(F.avg("total_order_value")).alias("avg_order_value"),
        round_half_away(F.avg("review_score")).alias("avg_review_score"),
        pct(count_if(F.col("is_on_time_delivery")), F.count(F.lit(1))).alias("on_time_pct"),
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Delivered orders and revenue per purchase month ('yyyy-MM')."""
    return (
        _delivered(fact)
        .groupBy(F.date_format("order_purchase_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), round_money(F.sum("total_order_value")).alias("revenue"))
    )


def review_distribution(fact: DataFrame) -> DataFrame:
    """Orders per (possibly fractional) mean review score."""
    return fact.filter(F.col("review_score").isNotNull()).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("count")
    )


def status_breakdown(fact: DataFrame) -> DataFrame:
    """Orders and percentage share per status."""
    counts = fact.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
    return with_totals(counts, {"_all": F.sum("count")}).select(
        "order_status", "count", round_half_away(pct("count", "_all")).alias("percentage")
    )


def top_categories(fact: DataFrame, items: DataFrame, dim_product: DataFrame, k: int = 15) -> DataFrame:
    """Top categories by delivered revenue; each order counts once per distinct category in it."""
    pairs = (
        items.select("order_id", "product_id")
        .join(dim_product.select("product_id", F.col("product_category_name_en").alias("category")), "product_id")
        .select("order_id", "category")
        .distinct()
    )
    return (
        pairs.join(_delivered(fact).select("order_id", "total_order_value"), "order_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_money(F.sum("total_order_value")).alias("revenue"),
            round_half_away(F.avg("total_order_value")).alias("avg_order_value"),
        )
        .orderBy(F.col("revenue").desc(), F.col("category").asc())
        .limit(k)
    )


def sales_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered orders and revenue per cleaned customer state."""
    return (
        _delivered(fact)
        .select("customer_id", "total_order_value")
        .join(dim_customer.select("customer_id", F.col("customer_state").alias("state")), "customer_id")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("orders"), round_money(F.sum("total_order_value")).alias("revenue"))
    )


def payment_mix(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top combinations of payment types among delivered orders."""
    return (
        _delivered(fact)
        .filter(F.col("payment_types").isNotNull())
        .groupBy("payment_types")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_money(F.sum("total_payment_value")).alias("total_paid"),
            round_half_away(F.avg("max_installments")).alias("avg_installments"),
        )
        .orderBy(F.col("orders").desc(), F.col("payment_types").asc())
        .limit(k)
    )


def top_sellers(dim_seller: DataFrame, k: int = 20) -> DataFrame:
    """Sellers with orders, by item revenue."""
    return (
        dim_seller.filter(F.col("total_orders") > 0)
        .select(
            "seller_id",
            "seller_city",
            "seller_state",
            "total_orders",
            "total_revenue",
            "unique_products_sold",
            "seller_tier",
        )
        .orderBy(F.col("total_revenue").desc(), F.col("seller_id").asc())
        .limit(k)
    )


def segment_summary(dim_customer: DataFrame, order_value: float = 150.0) -> DataFrame:
    """Accounts with orders per segment: count, mean orders, order-count LTV and mean rating."""
    return (
        dim_customer.filter(F.col("total_orders") > 0)
        .groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            round_half_away(F.avg("total_orders")).alias("avg_orders"),
            round_half_away(F.avg(F.col("total_orders") * F.lit(float(order_value)))).alias("estimated_ltv"),
            round_half_away(F.avg("avg_review_score")).alias("avg_rating"),
        )
    )


def customers_by_state(dim_customer: DataFrame, k: int = 15) -> DataFrame:
    """States with the most ordering accounts, with mean orders per account."""
    return (
        dim_customer.filter(F.col("total_orders") > 0)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            round_half_away(F.avg("total_orders")).alias("avg_orders_per_customer"),
        )
        .orderBy(F.col("customers").desc(), F.col("customer_state").asc_nulls_last())
        .limit(k)
    )


SENTIMENT_ORDER = ("positive", "neutral", "negative")


def sentiment_summary(fact: DataFrame) -> DataFrame:
    """Orders, mean score and share per review sentiment, positive first."""
    counts = (
        fact.filter(F.col("review_sentiment").isNotNull())
        .groupBy("review_sentiment")
        .agg(F.count(F.lit(1)).alias("count"), round_half_away(F.avg("review_score")).alias("avg_score"))
    )
    order = ladder([(F.col("review_sentiment") == s, i + 1) for i, s in enumerate(SENTIMENT_ORDER)], None)
    return (
        with_totals(counts, {"_all": F.sum("count")})
        .select(
            "review_sentiment",
            "count",
            "avg_score",
            round_half_away(pct("count", "_all")).alias("percentage"),
            order.cast("int").alias("sort_order"),
        )
        .orderBy("sort_order")
    )


def top_customers(dim_customer: DataFrame, k: int = 25) -> DataFrame:
    """Accounts with the most orders."""
    return (
        dim_customer.filter(F.col("total_orders") > 0)
        .select(
            "customer_id",
            "customer_city",
            "customer_state",
            "total_orders",
            "delivered_orders",
            "avg_review_score",
            "customer_segment",
        )
        .orderBy(F.col("total_orders").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def health_scores(fact: DataFrame) -> DataFrame:
    """Order-level data health in long form: one (metric, value) row per measure."""
    n = F.count(F.lit(1))
    wide = fact.agg(
        n.alias("n"),
        count_if(F.col("has_data_quality_issue")).alias("quality_issues"),
        count_if(F.col("has_payment_mismatch")).alias("payment_mismatches"),
        count_if(F.col("review_score").isNull()).alias("missing_reviews"),
        count_if(F.col("is_delivered")).alias("delivered"),
        F.avg("delivery_days").alias("avg_days"),
    )
    one = F.lit(1.0)
    metrics = [
        ("total_orders", F.col("n")),
        ("quality_issues", F.col("quality_issues")),
        ("payment_mismatches", F.col("payment_mismatches")),
        ("missing_reviews", F.col("missing_reviews")),
        ("delivered_orders", F.col("delivered")),
        ("data_quality_score", (one - ratio("quality_issues", "n")) * 100.0),
        ("review_completeness", (one - ratio("missing_reviews", "n")) * 100.0),
        ("payment_accuracy", (one - ratio("payment_mismatches", "n")) * 100.0),
        ("delivery_rate", pct("delivered", "n")),
        ("avg_delivery_days", round_half_away("avg_days")),
    ]
    cols = wide.select(*[c.cast("double").alias(name) for name, c in metrics])
    return cols.unpivot([], [name for name, _ in metrics], "metric", "value")


# Delivery-time buckets: (upper bound in days, label); beyond the last bound is '>30 days'.
DELIVERY_BUCKETS = ((7, "≤7 days"), (14, "8-14 days"), (21, "15-21 days"), (30, "22-30 days"))
LAST_BUCKET = ">30 days"


def delivery_buckets(fact: DataFrame) -> DataFrame:
    """Delivered orders and mean review score per delivery-time bucket."""
    d = F.col("delivery_days")
    label = ladder([(d <= hi, name) for hi, name in DELIVERY_BUCKETS], LAST_BUCKET)
    order = ladder([(d <= hi, i + 1) for i, (hi, _) in enumerate(DELIVERY_BUCKETS)], len(DELIVERY_BUCKETS) + 1)
    return (
        fact.filter(F.col("is_delivered") & d.isNotNull())
        .groupBy(label.alias("delivery_bucket"), order.cast("int").alias("bucket_order"))
        .agg(F.count(F.lit(1)).alias("orders"), round_half_away(F.avg("review_score")).alias("avg_review"))
        .select("delivery_bucket", "orders", "avg_review", "bucket_order")
        .orderBy("bucket_order")
    )


def business_overview(fact: DataFrame) -> DataFrame:
    """Delivered orders: counts, revenue, means and the purchase-date span."""
    return (
        _delivered(fact)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("customer_id").alias("total_customers"),
            round_money(F.sum("total_order_value")).alias("total_revenue"),
            round_half_away(F.avg("total_order_value")).alias("avg_order_value"),
            round_half_away(F.avg("review_score")).alias("avg_review_score"),
            F.min("order_purchase_date").alias("first_order_date"),
            F.max("order_purchase_date").alias("last_order_date"),
        )
        .withColumn("days_of_data", F.datediff("last_order_date", "first_order_date").cast("bigint"))
    )


def revenue_trend(daily: DataFrame) -> DataFrame:
    """Monthly revenue, orders and mean order value from the daily mart, with overall growth.

    ``aov`` is the mean over the month's (state, category, tier) groups of each group's mean
    daily ``avg_order_value``.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    groups = daily.groupBy(month, "customer_state", "product_category", "product_tier").agg(
        F.sum("total_revenue").alias("revenue"),
        F.sum("total_orders").alias("orders"),
        F.avg("avg_order_value").alias("group_aov"),
    )
    months = groups.groupBy("month").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.avg("group_aov").alias("aov"),
    )
    ends = months.agg(
        F.min_by("revenue", "month").alias("_first"),
        F.max_by("revenue", "month").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    growth = F.when(F.col("_n") > 1, (ratio("_last", "_first") - 1.0) * 100.0)
    ends = ends.select(growth.alias("total_growth_pct"), F.lit(1).alias("_one"))
    return (
        months.withColumn("_one", F.lit(1))
        .join(F.broadcast(ends), "_one")
        .select("month", "revenue", "orders", "aov", "total_growth_pct")
    )


def category_leaders(product_perf: DataFrame, k: int | None = 15) -> DataFrame:
    """The ``k`` categories of most revenue in the product performance mart, or all; with orders and mean rating."""
    rows = (
        product_perf.filter(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            F.sum("total_orders").cast("bigint").alias("orders"),
            F.sum("total_revenue").cast(MONEY).alias("revenue"),
            F.avg("avg_review_score").alias("avg_rating"),
        )
        .orderBy(F.col("revenue").desc(), F.col("product_category").asc())
    )
    return rows if k is None else rows.limit(k)


def state_leaders(daily: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` states of most revenue in the daily mart, or all; with orders and distinct cities."""
    rows = (
        daily.groupBy("customer_state")
        .agg(
            F.sum("total_orders").cast("bigint").alias("orders"),
            F.sum("total_revenue").cast(MONEY).alias("revenue"),
            F.count_distinct("customer_city").alias("cities"),
        )
        .orderBy(F.col("revenue").desc(), F.col("customer_state").asc_nulls_last())
    )
    return rows if k is None else rows.limit(k)


def retention_matrix(retention: DataFrame, since: str | _dt.date = "2017-01-01", max_age: int = 12) -> DataFrame:
    """Cohort-by-age matrix of mean retention across states (ages 0..max_age as columns)."""
    ages = list(range(max_age + 1))
    rows = retention.filter((F.col("cohort_month") >= _lit_date(since)) & (F.col("months_since_cohort") <= max_age))
    wide = rows.groupBy("cohort_month_name").pivot("months_since_cohort", ages).agg(F.avg("retention_rate_pct"))
    return wide.select(
        "cohort_month_name", *[F.col(str(a)).cast("double").alias(f"age_{a}") for a in ages]
    )


def _cohort_rows(cohorts: DataFrame, since: str | _dt.date) -> DataFrame:
    return cohorts.filter(F.col("cohort_month") >= _lit_date(since))


def cohort_ltv(cohorts: DataFrame, since: str | _dt.date = "2017-01-01", k: int = 5) -> DataFrame:
    """Per cohort month: summed size and revenue, mean LTV, orders and score, top-k LTV rank."""
    per = _cohort_rows(cohorts, since).groupBy("cohort_month_name").agg(
        F.sum("cohort_size").cast("bigint").alias("cohort_size"),
        F.avg("customer_ltv").alias("customer_ltv"),
        F.avg("avg_orders_per_customer").alias("avg_orders_per_customer"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.avg("avg_review_score").alias("avg_review_score"),
    )
    # One row per cohort month: a bounded table, ranked in a single ordered window.
    rank = F.row_number().over(
        Window.orderBy(F.col("customer_ltv").desc_nulls_last(), F.col("cohort_month_name").asc())
    )
    return per.withColumn("_r", rank).select(
        "cohort_month_name",
        "cohort_size",
        "customer_ltv",
        "avg_orders_per_customer",
        "total_revenue",
        "avg_review_score",
        F.when((F.col("_r") <= k) & F.col("customer_ltv").isNotNull(), F.col("_r")).cast("int").alias("ltv_rank"),
    )


def cohort_segment_mix(cohorts: DataFrame, since: str | _dt.date = "2017-01-01") -> DataFrame:
    """Mean loyal, repeat and one-time share per cohort month, plus an 'all' row."""
    shares = ["loyal_pct", "repeat_pct", "one_time_pct"]
    per = _cohort_rows(cohorts, since).groupBy("cohort_month_name").agg(*[F.avg(c).alias(c) for c in shares])
    overall = per.agg(*[F.avg(c).alias(c) for c in shares]).select(F.lit("all").alias("cohort_month_name"), *shares)
    return per.unionByName(overall)


def _curve_rows(retention: DataFrame, first, last, max_age: int) -> DataFrame:
    c = F.col("cohort_month")
    return retention.filter(
        (c >= _lit_date(first)) & (c <= _lit_date(last)) & (F.col("months_since_cohort") <= max_age)
    )


def retention_curve(
    retention: DataFrame, first: str = "2017-01-01", last: str = "2017-06-01", max_age: int = 12
) -> DataFrame:
    """Retention by age for a range of cohorts, with the mean curve across all selected rows."""
    rows = _curve_rows(retention, first, last, max_age)
    per = rows.groupBy("cohort_month_name", "months_since_cohort").agg(
        F.avg("retention_rate_pct").alias("retention_rate_pct"),
        F.sum("active_customers").cast("bigint").alias("active_customers"),
        F.sum("cohort_size").cast("bigint").alias("cohort_size"),
    )
    mean = rows.groupBy("months_since_cohort").agg(F.avg("retention_rate_pct").alias("mean_curve_pct"))
    return per.join(mean, "months_since_cohort").select(
        "cohort_month_name",
        "months_since_cohort",
        "retention_rate_pct",
        "active_customers",
        "cohort_size",
        "mean_curve_pct",
    )


def cohort_revenue_curve(
    retention: DataFrame, first: str = "2017-01-01", last: str = "2017-03-01", max_age: int = 12
) -> DataFrame:
    """Cumulative revenue, and the same per cohort member, by age for a range of cohorts."""
    return (
        _curve_rows(retention, first, last, max_age)
        .groupBy("cohort_month_name", "months_since_cohort")
        .agg(
            F.sum("cumulative_revenue").cast(MONEY).alias("cumulative_revenue"),
            F.sum("cohort_size").cast("bigint").alias("cohort_size"),
        )
        .withColumn("revenue_per_customer", ratio("cumulative_revenue", "cohort_size"))
    )


def cohort_alerts(ltv: DataFrame, mix: DataFrame, curve: DataFrame) -> DataFrame:
    """Best cohort, low-loyalty, weak-retention and high one-time alerts, and an LTV target."""
    best = ltv.agg(
        F.min_by(
            "cohort_month_name", F.when(F.col("customer_ltv").isNotNull(), F.struct(-F.col("customer_ltv"), "cohort_month_name"))
        ).alias("best_cohort"),
        F.max("customer_ltv").alias("best_ltv"),
        F.avg("customer_ltv").alias("avg_ltv"),
        F.lit(1).alias("_one"),
    )
    overall = mix.filter(F.col("cohort_month_name") == "all").select(
        F.col("loyal_pct").alias("avg_loyal_pct"), F.col("one_time_pct").alias("avg_one_time_pct"), F.lit(1).alias("_one")
    )
    age3 = curve.agg(F.max(F.when(F.col("months_since_cohort") == 3, F.col("mean_curve_pct"))).alias(
        "age3_retention_pct"
    )).withColumn("_one", F.lit(1))
    j = best.join(overall, "_one", "left").join(age3, "_one", "left")
    return j.select(
        "best_cohort",
        "best_ltv",
        "avg_loyal_pct",
        (F.col("avg_loyal_pct") < 30).alias("low_loyal_alert"),
        "age3_retention_pct",
        F.coalesce(F.col("age3_retention_pct") < 50, F.lit(False)).alias("weak_retention_alert"),
        "avg_one_time_pct",
        (F.col("avg_one_time_pct") > 50).alias("high_one_time_alert"),
        "avg_ltv",
        (F.col("avg_ltv") * 1.2).alias("ltv_target"),
    )


def trailing_sales(daily: DataFrame, as_of: str | _dt.date = "2018-10-01", months: int = 12) -> DataFrame:
    """Monthly revenue and orders over the ``months`` months before ``as_of``."""
    ref = _lit_date(as_of)
    m = month_start("order_date")
    return (
        daily.filter((m >= F.add_months(ref, -months)) & (m < ref))
        .groupBy(m.alias("month_date"))
        .agg(F.sum("total_revenue").cast(MONEY).alias("revenue"), F.sum("total_orders").cast("bigint").alias("orders"))
    )


def top_products_by_category(
    fact: DataFrame,
    items: DataFrame,
    dim_product: DataFrame,
    month: str | _dt.date = "2018-08-01",
    k: int = 10,
    exclude_statuses: Sequence[str] = ("canceled",),
) -> DataFrame:
    """The k products with the highest revenue in each category for one purchase month."""
    m = _lit_date(month)
    orders = fact.filter(
        ~F.col("order_status").isin(*exclude_statuses) & (month_start("order_purchase_date") == m)
    ).select("order_id")
    per = (
        items.select("order_id", "product_id", (F.col("price") + F.col("freight_value")).alias("v"))
        .join(orders, "order_id")
        .join(dim_product.select("product_id", F.col("product_category_name_en").alias("product_category")), "product_id")
        .groupBy("product_category", "product_id")
        .agg(
            F.coalesce(F.sum("v"), F.lit(0)).cast(MONEY).alias("total_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
        )
    )
    w = Window.partitionBy("product_category").orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
    return per.withColumn("category_revenue_rank", F.row_number().over(w)).filter(
        F.col("category_revenue_rank") <= k
    )


def sales_by_month_category_state(
    fact: DataFrame, dim_customer: DataFrame, items: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Delivered orders, revenue and mean score per month, category and state from the star."""
    return (
        _delivered(fact)
        .select("order_id", "customer_id", "order_purchase_date", "total_order_value", "review_score")
        .join(items.select("order_id", "product_id"), "order_id")
        .join(dim_product.select("product_id", "product_category_name_en"), "product_id")
        .join(dim_customer.select("customer_id", "customer_state"), "customer_id")
        .groupBy(month_start("order_purchase_date").alias("month"), "product_category_name_en", "customer_state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("total_order_value").cast(MONEY).alias("revenue"),
            F.avg("review_score").alias("avg_review"),
        )
    )


def key_insights(
    dim_customer: DataFrame, segments: DataFrame, categories: DataFrame, states: DataFrame, top: int = 3
) -> DataFrame:
    """Loyal share of ordering accounts, best-LTV segment and top-N revenue concentration.

    ``categories`` and ``states`` are the leader reports over all categories and states; concentration
    divides the top-N revenue by that of all.
    """
    seg = segments.agg(
        pct(F.sum(F.when(F.col("customer_segment") == "loyal", F.col("customers"))), F.sum("customers")).alias(
            "loyal_customer_pct"
        ),
        F.max_by("customer_segment", F.struct("estimated_ltv", "customer_segment")).alias("best_ltv_segment"),
        F.max("estimated_ltv").alias("best_segment_ltv"),
    ).withColumn("_one", F.lit(1))

    def concentration(df: DataFrame, key: str, name: str) -> DataFrame:
        r = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col(key).asc_nulls_last()))
        return (
            df.select(key, "revenue", r.alias("_r"))
            .agg(pct(F.sum(F.when(F.col("_r") <= top, F.col("revenue"))), F.sum("revenue")).alias(name))
            .withColumn("_one", F.lit(1))
        )

    return (
        seg.join(concentration(categories, "product_category", "top3_category_revenue_pct"), "_one")
        .join(concentration(states, "customer_state", "top3_state_revenue_pct"), "_one")
        .select("loyal_customer_pct", "best_ltv_segment", "best_segment_ltv", "top3_category_revenue_pct",
                "top3_state_revenue_pct")
    )


def summary_metrics(overview: DataFrame, categories: DataFrame, states: DataFrame) -> DataFrame:
    """Seven formatted (metric, value) rows for export."""
    top_cat = categories.agg(F.max_by("product_category", F.struct("revenue", F.col("product_category"))).alias("tc"))
    top_state = states.agg(F.max_by("customer_state", F.struct("revenue", F.col("customer_state"))).alias("ts"))
    one = F.lit(1)
    row = (
        overview.withColumn("_one", one)
        .join(top_cat.withColumn("_one", one), "_one")
        .join(top_state.withColumn("_one", one), "_one")
    )
    wide = row.select(
        F.concat(F.lit("$"), F.format_number("total_revenue", 2)).alias("Total Revenue"),
        F.format_number("total_orders", 0).alias("Total Orders"),
        F.format_number("total_customers", 0).alias("Unique Customers"),
        F.concat(F.lit("$"), F.format_number("avg_order_value", 2)).alias("Average Order Value"),
        F.col("tc").alias("Top Category"),
        F.col("ts").alias("Top State"),
        F.concat(F.format_number("avg_review_score", 2), F.lit("/5.0")).alias("Average Rating"),
    )
    return wide.unpivot([], wide.columns, "metric", "value")
