"""Approximate aggregates and learned models over orders.

* Distinct buyers use HyperLogLog++ (``approx_count_distinct``): a fixed-size sketch per group,
  merged across partitions, so a state holding a third of all orders costs no more memory than
  a small one.
* Delivery-time quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per group).
* Value clusters and the churn model use Spark ML, whose k-means and logistic regression
  aggregate gradients and centres across executors (``treeAggregate``), never on one machine.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.expressions import count_if, month_start
from bazaar.operators.staging import clean_customers
from bazaar.operators.warehouse import known_customer_orders
from bazaar.session import stored

# Relative standard deviation of the distinct-buyer sketch (1% keeps every group within 5%).
# Sketches of 2**14 registers: exact for small groups, within about 1% for large ones.
BUYERS_LOG_REGISTERS = 14
# Rank accuracy of the quantile summaries: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def _orders_with_buyer(orders_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    customers = clean_customers(customers_raw).select("customer_id", "customer_unique_id", "customer_state")
    return known_customer_orders(orders_raw, customers_raw).join(customers, "customer_id")


def approx_distinct_buyers(
    orders_raw: DataFrame, customers_raw: DataFrame, log_registers: int = BUYERS_LOG_REGISTERS
) -> DataFrame:
    """Orders and an estimate of distinct persons per purchase month and customer state."""
    return (
        _orders_with_buyer(orders_raw, customers_raw)
        .groupBy(month_start("order_purchase_timestamp").alias("month"), "customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", log_registers)), F.lit(0))
            .cast("double")
            .alias("approx_buyers"),
        )
    )


def delivery_time_quantiles(
    orders_raw: DataFrame, customers_raw: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per customer state."""
    q = F.percentile_approx("delivery_days", list(QUANTILES), accuracy)
    return (
        _orders_with_buyer(orders_raw, customers_raw)
        .filter((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "customer_state",
            "orders",
            *[F.col("_q")[i].cast("bigint").alias(f"p{int(p * 100)}_days") for i, p in enumerate(QUANTILES)],
        )
    )


def buyer_rfm(
    orders_raw: DataFrame, customers_raw: DataFrame, items_raw: DataFrame, as_of: str | _dt.date
) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value (item totals) per buyer (person)."""
    orders = _orders_with_buyer(orders_raw, customers_raw)
    value = (
        items_raw.groupBy("order_id")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("order_value"))
    )
    ref = F.to_date(F.lit(str(as_of)))
    return (
        orders.join(value, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.datediff(ref, F.to_date(F.max("order_purchase_timestamp"))).cast("double").alias("recency_days"),
            F.count(F.lit(1)).cast("double").alias("frequency"),
            F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("monetary"),
        )
    )


def customer_value_clusters(
    orders_raw: DataFrame,
    customers_raw: DataFrame,
    items_raw: DataFrame,
    as_of: str | _dt.date = "2018-10-01",
    k: int = 4,
    seed: int = 7,
    max_iter: int = 50,
    tol: float = 1e-6,
) -> DataFrame:
    """Buyers grouped by k-means on standardised recency, log-frequency and log-spend.

    Lloyd iterations run until the centres move less than ``tol`` (or ``max_iter``). Clusters are
    then renumbered by mean spend, so ``value_rank`` 1 is the most valuable group whatever the
    random start.
    """
    rfm = buyer_rfm(orders_raw, customers_raw, items_raw, as_of).select(
        "*", F.log1p("frequency").alias("_lf"), F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_lm")
    )
    rfm = stored(rfm, "buyers")  # read by every stage of the fit and once more to assign clusters
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["recency_days", "_lf", "_lm"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(rfm)
    assigned = model.transform(rfm)
    # Rank clusters by mean spend: a k-row aggregate joined back on the cluster id.
    ranks = assigned.groupBy("cluster").agg(F.avg("monetary").alias("_mean_spend"))
    ranks = ranks.select(
        "cluster",
        # k rows: one ordered window is enough.
        F.row_number().over(Window.orderBy(F.col("_mean_spend").desc(), F.col("cluster").asc())).alias("value_rank"),
    )
    return assigned.join(F.broadcast(ranks), "cluster").select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("value_rank").cast("int").alias("value_rank"),
        vector_to_array("features").alias("scaled_features"),
    )


CHURN_FEATURES = (
    "orders",
    "spend",
    "days_since_last",
    "tenure_days",
    "avg_delay_days",
    "late_share",
    "avg_review",
    "low_review_share",
)


def churn_training_set(
    orders_raw: DataFrame,
    customers_raw: DataFrame,
    items_raw: DataFrame,
    reviews_raw: DataFrame,
    cutoff: str | _dt.date = "2018-03-01",
    horizon_days: int = 180,
) -> DataFrame:
    """Per buyer active before ``cutoff``: history features and the churn label.

    The label is 1 when the buyer places no order in the ``horizon_days`` days from the cutoff.
    Only orders, deliveries and reviews dated before the cutoff feed the features, so nothing from
    the label window leaks in.
    """
    from bazaar.operators.warehouse import review_rollup

    ref = F.to_date(F.lit(str(cutoff)))
    orders = _orders_with_buyer(orders_raw, customers_raw).withColumn("_d", F.to_date("order_purchase_timestamp"))
    delivered = F.to_date("order_delivered_customer_date") < ref
    before = orders.filter(F.col("_d") < ref).withColumn(
        "delivery_delay_days", F.when(delivered, F.col("delivery_delay_days"))
    )
    after = (
        orders.filter((F.col("_d") >= ref) & (F.col("_d") < F.date_add(ref, horizon_days)))
        .select("customer_unique_id")
        .distinct()
        .withColumn("_returned", F.lit(1))
    )
    value = items_raw.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("_value"))
    known_reviews = reviews_raw.filter(F.to_date("review_creation_date") < ref)
    reviews = review_rollup(known_reviews).select("order_id", "review_score")
    hist = (
        before.join(value, "order_id", "left")
        .join(reviews, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("orders"),
            F.coalesce(F.sum("_value"), F.lit(0)).cast("double").alias("spend"),
            F.datediff(ref, F.max("_d")).cast("double").alias("days_since_last"),
            F.datediff(ref, F.min("_d")).cast("double").alias("tenure_days"),
            F.coalesce(F.avg("delivery_delay_days"), F.lit(0.0)).alias("avg_delay_days"),
            (count_if(F.col("delivery_delay_days") > 0) / F.count(F.lit(1))).alias("late_share"),
            F.coalesce(F.avg("review_score"), F.lit(3.0)).alias("avg_review"),
            (count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).alias("low_review_share"),
        )
    )
    return hist.join(after, "customer_unique_id", "left").select(
        "customer_unique_id",
        *CHURN_FEATURES,
        F.when(F.col("_returned").isNull(), 1.0).otherwise(0.0).alias("label"),
    )


def churn_model(
    orders_raw: DataFrame,
    customers_raw: DataFrame,
    items_raw: DataFrame,
    reviews_raw: DataFrame,
    cutoff: str | _dt.date = "2018-03-01",
    horizon_days: int = 180,
    test_fraction: float = 0.2,
    seed: int = 11,
) -> DataFrame:
    """Churn probability per buyer from a logistic regression, with a held-out split flag.

    Buyers are split by a hash of their id (stable across runs and partitionings); the model is
    fitted on the training part and scores everyone, so held-out accuracy can be measured on the
    rows marked ``is_test``.
    """
    data = churn_training_set(orders_raw, customers_raw, items_raw, reviews_raw, cutoff, horizon_days)
    bucket = F.abs(F.xxhash64("customer_unique_id", F.lit(seed))) % 1000
    data = stored(data.withColumn("is_test", bucket < int(test_fraction * 1000)), "churn-features")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.filter(~F.col("is_test")))
    scored = model.transform(data)
    return scored.select(
        "customer_unique_id",
        *CHURN_FEATURES,
        F.col("label").cast("int").alias("churned"),
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("prediction").cast("int").alias("predicted_churn"),
        "is_test",
    )
