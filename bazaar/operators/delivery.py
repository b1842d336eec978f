"""The delivery time to promise at checkout, kept for nine orders in ten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE = ("seller_state", "customer_state")
PRECISION = 10_000


def days_between(start: str, end: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / 86400.0


def delivery_promise(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    cutoff: str,
    kept: float = 0.9,
    settled_days: int = 60,
    weight: int = 300,
) -> DataFrame:
    """Actual, estimated and promised days of every order purchased at or after ``cutoff``.

    The promise is the time within which the share ``kept`` of earlier orders arrived on the route from seller
    to buyer state. Routes with few orders lean on the figure for all routes, which counts like ``weight``
    orders. An order from several states gets the longest promise.

    Only deliveries before ``cutoff`` count, of orders that were placed ``settled_days`` or more earlier:
    of later orders, just the fast deliveries would be known. Without such history the promise is the
    estimate given to the buyer, or 0 if there is none.
    """
    start = F.lit(cutoff).cast("timestamp_ntz")
    bought, delivered = "order_purchase_timestamp", "order_delivered_customer_date"
    orders = orders.dropDuplicates(["order_id"]).select(
        "order_id",
        "customer_id",
        bought,
        delivered,
        days_between(bought, delivered).alias("actual_days"),
        days_between(bought, "order_estimated_delivery_date").alias("estimated_days"),
    )
    settled = F.col(bought) < start - F.expr(f"INTERVAL {int(settled_days)} DAYS")
    history = orders.where(settled & (F.col(delivered) < start) & (F.col("actual_days") >= 0))
    new = orders.where(F.col(bought) >= start)

    buyers = customers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    origins = items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id")
    origins = origins.select("order_id", "seller_state").distinct()

    def routes(of: DataFrame) -> DataFrame:
        return of.join(buyers, "customer_id", "left").join(origins, "order_id", "left")

    def usual() -> Column:
        return F.percentile_approx("actual_days", kept, PRECISION)

    known = routes(history).groupBy(*ROUTE).agg(usual().alias("own"), F.count(F.lit(1)).alias("n"))
    known = known.select(F.struct(*ROUTE).alias("route"), "own", "n")
    overall = history.agg(usual().alias("all_routes"), F.lit(1).alias("_one"))

    share = F.coalesce(F.col("n") / (F.col("n") + weight), F.lit(0.0))
    promise = F.coalesce("own", F.lit(0.0)) * share + F.col("all_routes") * (1 - share)
    promises = (
        routes(new.withColumn("_one", F.lit(1)))
        .join(known, F.struct(*ROUTE).eqNullSafe(F.col("route")), "left")
        .join(F.broadcast(overall), "_one")
        .groupBy("order_id", "actual_days", "estimated_days")
        .agg(F.max(promise).alias("promise"))
    )
    estimate = F.greatest(F.coalesce("estimated_days", F.lit(0.0)), F.lit(0.0))
    return promises.select("order_id", "actual_days", "estimated_days", F.coalesce("promise", estimate).alias("promised_days"))
