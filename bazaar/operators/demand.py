"""Forecasts of the items that each product category will sell.

Sales are added up over periods of 28 days, counted back from the latest sale. Each category is forecast by
exponential smoothing, with the rate that would have forecast its own recent periods best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.staging import clean_products
from bazaar.operators.warehouse import distinct_orders

DAYS = 28
RATES = (1.0, 0.7, 0.5, 0.3, 0.15)
TRIALS = 6  # recent periods on which a rate is judged


def _smoothed(sales: Column, rate: float) -> Column:
    """The level after the latest of ``sales``, which stand newest first. No sales give 0."""
    oldest = F.coalesce(F.try_element_at(sales, F.lit(-1)), F.lit(0.0))
    return F.aggregate(F.reverse(sales), oldest, lambda level, sold: level + rate * (sold - level))


def _after(sales: Column, periods: Column | int) -> Column:
    return F.slice(sales, F.lit(1) + periods, F.greatest(F.size(sales) - periods, F.lit(0)))


def _forecast(sales: Column) -> Column:
    """The next period's sales, by the rate that would have missed the last few periods by the least."""

    def missed(rate: float) -> Column:
        trials = F.slice(F.sequence(F.lit(1), F.greatest(F.size(sales), F.lit(1))), 1, TRIALS)
        return F.aggregate(
            trials,
            F.lit(0.0),
            lambda total, t: total + F.abs(F.coalesce(F.get(sales, t - 1), F.lit(0.0)) - _smoothed(_after(sales, t), rate)),
        )

    choices = F.array(*[F.struct(missed(r).alias("missed"), F.lit(i).alias("i"), _smoothed(sales, r).alias("next")) for i, r in enumerate(RATES)])
    return F.array_min(choices)["next"]


def demand_forecast(orders_raw: DataFrame, items_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Per product category: items sold in the last 28 days and in those before, and forecasts.

    ``forecast_items`` is for the 28 days after the latest sale. ``backtest_items`` is what the same method
    would have said for the last 28 days, from earlier sales alone. Canceled orders and items of unknown
    products don't count.
    """
    orders = distinct_orders(orders_raw).where("order_status <> 'canceled'")
    category = clean_products(products_raw).select("product_id", F.col("product_category_name_en").alias("product_category"))
    sold = (
        items_raw.select("order_id", "product_id")
        .join(orders.select("order_id", F.to_date("order_purchase_timestamp").alias("day")), "order_id")
        .join(category, "product_id")
        .groupBy("product_category", "day").agg(F.count("*").alias("items"))
    )
    days = sold.agg(F.max("day").alias("latest"), F.min("day").alias("earliest"))
    period = F.floor(F.datediff("latest", "day") / DAYS).cast("int")
    whole = F.floor((F.datediff("latest", "earliest") + 1) / DAYS).cast("int")  # an unfinished first period is left out
    by_period = (
        sold.crossJoin(F.broadcast(days))  # one row
        .groupBy("product_category", period.alias("period"), F.greatest(whole, F.lit(2)).alias("periods"))
        .agg(F.sum("items").cast("double").alias("items"))
    )
    series = by_period.groupBy("product_category", "periods").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "items"))).alias("items")  # an entry for every 28 days
    )
    sales = F.transform(F.sequence(F.lit(0), F.col("periods") - 1), lambda p: F.coalesce(F.try_element_at("items", p), F.lit(0.0)))
    return series.select("product_category", sales.alias("sales")).select(
        "product_category",
        F.col("sales")[0].cast("long").alias("actual_items"),
        F.col("sales")[1].cast("long").alias("previous_items"),
        _forecast(_after(F.col("sales"), 1)).alias("backtest_items"),
        _forecast(F.col("sales")).alias("forecast_items"),
    )
