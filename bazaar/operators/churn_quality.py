"""How well the churn model ranks customers it has not seen, and how far its probabilities can be trusted."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.analytics import CHURN_FEATURES, churn_training_set
from bazaar.operators.running import with_running_sums
from bazaar.session import stored

HORIZON_DAYS = 180
LOGS = ("orders", "spend", "days_since_last", "tenure_days")


def held_out(customer_id: str) -> Column:
    """A quarter of all accounts, by a hash of the id."""
    return F.substring(F.md5(customer_id), 1, 1).isin("0", "1", "2", "3")


def account_churn(
    orders_raw: DataFrame, customers_raw: DataFrame, items_raw: DataFrame, reviews_raw: DataFrame, cutoff: str
) -> DataFrame:
    """(customer_id, label, probability) for the held-out accounts that ordered before ``cutoff``.

    The label is 1 if no order follows within 180 days. The model is learned from the other accounts as they
    stood 180 days before the cutoff, so that it knows only what had happened by then.
    """
    accounts = customers_raw.withColumn("customer_unique_id", F.col("customer_id"))
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in LOGS]

    def as_of(day: str) -> DataFrame:
        found = churn_training_set(orders_raw, accounts, items_raw, reviews_raw, day, HORIZON_DAYS)
        return found.withColumnRenamed("customer_unique_id", "customer_id").select("*", *logs)

    earlier = dt.date.fromisoformat(cutoff[:10]) - dt.timedelta(days=HORIZON_DAYS)
    known = stored(as_of(earlier.isoformat()).where(~held_out("customer_id")), "known-accounts")
    scored = stored(as_of(cutoff[:10]).where(held_out("customer_id")), "held-out-accounts")
    if known.isEmpty():
        return scored.select("customer_id", "label", F.lit(0.5).alias("probability"))
    columns = [*CHURN_FEATURES, *[f"log_{c}" for c in LOGS]]
    steps = [
        VectorAssembler(inputCols=columns, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    probability = F.try_element_at(vector_to_array("probability"), F.lit(2))
    model = Pipeline(stages=steps).fit(known)
    return model.transform(scored).select("customer_id", "label", F.coalesce(probability, F.lit(0.0)).alias("probability"))


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row for ``scored`` (label, probability): customers, churned_customers, auc, calibration_error.

    ``auc`` is the chance that a churned account has a higher probability than another, ties counting half,
    and null if one kind is missing. ``calibration_error`` is the mean distance of predicted and true share
    within tenths of the probability, weighted by accounts.
    """
    churned, stayed = F.sum("label").cast("long"), F.sum(1 - F.col("label")).cast("long")
    equal = scored.groupBy("probability").agg(churned.alias("churned"), stayed.alias("stayed"))
    ranked = with_running_sums(equal, [], [F.col("probability")], {"stayed_upto": F.col("stayed")})
    won = F.col("churned") * (F.col("stayed_upto") - F.col("stayed") / 2)
    ranks = ranked.agg(
        F.coalesce(F.sum(F.col("churned") + F.col("stayed")), F.lit(0)).alias("customers"),
        F.coalesce(F.sum("churned"), F.lit(0)).alias("churned_customers"),
        F.try_divide(F.sum(won), F.sum("churned").cast("double") * F.sum("stayed")).alias("auc"),
    )
    tenth = F.least(F.floor(F.col("probability") * 10), F.lit(9)).alias("tenth")
    off = scored.groupBy(tenth).agg(F.count("*").alias("n"), F.abs(F.avg("probability") - F.avg("label")).alias("off"))
    error = off.agg(F.try_divide(F.sum(F.col("n") * F.col("off")), F.sum("n")).alias("calibration_error"))
    return ranks.crossJoin(F.broadcast(error))  # one row each
