"""Building the marts from one stored star schema, and storing them for dashboards and reports.

Every mart reads the stored fact and dimensions, and marts that build on others read those as stored, so
nothing is computed twice. Marts that are read by date are stored in partitions, and all are sorted by
the columns that dashboards filter on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.expressions import month_start, surrogate_key
from bazaar.functions.short_ids import id_text, with_id_texts, with_short_ids
from bazaar.operators.marts import churn, cohorts, executive, performance, sales
from bazaar.plans import build
from bazaar.plans.star import Star
from bazaar.sources.storage import publish
from bazaar.sources.tables import RawTables

Stored = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Mart:
    """How a mart is made from the star and the marts stored before it, and how it is stored."""

    make: Callable[[Star, Stored, str], DataFrame]
    sort: tuple[str, ...] = ()
    partition: str | None = None
    value: Callable[[], Column] | None = None


# What the marts use of the fact and of the customers.
FACT_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_purchase_date", "delivery_days", "is_delivered",
    "total_products", "total_order_value", "payment_methods_count", "max_installments", "total_payment_value", "review_score",
    "review_sentiment", "is_on_time_delivery", "is_late_delivery", "has_payment_mismatch", "has_data_quality_issue",
)
CUSTOMER_COLUMNS = ("customer_id", "customer_state", "customer_city", "customer_segment")

# In the order in which they are built.
MARTS: dict[str, Mart] = {
    "sales_daily": Mart(
        lambda star, mart, as_of: sales.sales_daily(star.fact, star.customers, star.items, star.products),
        ("product_category", "customer_state"),
        "order_month",
        lambda: month_start("order_date"),
    ),
    "sales_monthly": Mart(
        lambda star, mart, as_of: sales.sales_monthly(mart("sales_daily")), ("month_date", "product_category", "customer_state")
    ),
    "customer_cohorts": Mart(
        lambda star, mart, as_of: cohorts.customer_cohorts(star.customers, star.fact), ("cohort_month", "customer_state")
    ),
    "retention_monthly": Mart(
        lambda star, mart, as_of: cohorts.retention_monthly(star.customers, star.fact), ("cohort_month", "customer_state")
    ),
    "retention_quarterly": Mart(
        lambda star, mart, as_of: cohorts.retention_quarterly(star.customers, star.fact),
        ("customer_state", "customer_city"),
        "cohort_quarter",
        lambda: F.col("cohort_quarter_start"),
    ),
    "unit_economics": Mart(
        lambda star, mart, as_of: cohorts.unit_economics(mart("retention_quarterly")), ("customer_state", "customer_city")
    ),
    "churn_risk": Mart(
        lambda star, mart, as_of: churn.churn_risk(star.customers, star.fact, as_of), ("churn_risk_segment", "customer_state")
    ),
    "product_performance": Mart(
        lambda star, mart, as_of: performance.product_performance(
            star.fact, star.items, star.products, star.sellers, product_order=id_text("product_id")
        ),
        ("month_date", "product_category"),
    ),
    "category_performance": Mart(
        lambda star, mart, as_of: performance.category_performance(
            star.raw.items, star.raw.products, star.raw.orders, star.raw.reviews
        )
    ),
    "geographic_performance": Mart(
        lambda star, mart, as_of: performance.geographic_performance(star.customers, star.fact), ("customer_state", "customer_city")
    ),
    "executive_summary": Mart(
        lambda star, mart, as_of: executive.executive_summary(
            star.fact, star.customers, star.items, star.products, mart("retention_quarterly"), mart("churn_risk")
        )
    ),
}


def mart_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored mart with the columns of its query. A filter on dates reads only their partitions if it
    names the partition column, for which read the folder itself."""
    stored = spark.read.parquet(mart_path(folder, name))
    return stored.drop(MARTS[name].partition) if MARTS[name].partition else stored


def store_mart(df: DataFrame, folder: str, name: str) -> tuple[int, int | None]:
    """Store a mart in place of its earlier version; its rows and, if it has any, partitions. Short ids become texts."""
    mart, path, spark = MARTS[name], mart_path(folder, name), df.sparkSession
    own = df.withColumn(mart.partition, mart.value()) if mart.partition else df
    publish(own, path, [mart.partition] if mart.partition else (), mart.sort, finish=with_id_texts)
    stored = spark.read.parquet(path)
    return stored.count(), stored.select(mart.partition).distinct().count() if mart.partition else None


def _dealt_by(key: str, df: DataFrame) -> DataFrame:
    """The rows, kept with all that share a key in one place, so that joins and groups by it need no shuffle."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).persist(StorageLevel.MEMORY_AND_DISK)


def _by_order(raw: RawTables) -> RawTables:
    """The raw tables with short ids, those that many tables of the star and marts read by order dealt out by it.

    What neither the star nor a mart uses is emptied. Of a review's text the first letter stays, which tells
    whether there is one.
    """
    short = raw.with_short_ids()
    unused = {"review_comment_title": "string", "review_creation_date": "timestamp_ntz", "review_answer_timestamp": "timestamp_ntz"}
    reviews = short.reviews.withColumns({c: F.lit(None).cast(kind) for c, kind in unused.items()})
    reviews = reviews.withColumn("review_comment_message", F.left("review_comment_message", F.lit(1)))
    return replace(
        short, orders=_dealt_by("order_id", short.orders), items=_dealt_by("order_id", short.items), reviews=_dealt_by("order_id", reviews)
    )


def build_marts(spark: SparkSession, raw: RawTables, folder: str, as_of: str) -> DataFrame:
    """Store the star schema and all marts under ``folder``; rows and partitions of each mart.

    The star goes to ``<folder>/warehouse``, each mart to ``<folder>/marts/<name>``. A rebuild replaces
    all of them. ``as_of`` is the day on which the risk of losing a customer is judged.
    """
    base = folder.rstrip("/")
    dealt = _by_order(raw)
    kept = [dealt.orders, dealt.items, dealt.reviews]
    rows = []
    try:
        build.build_warehouse(spark, dealt, f"{base}/warehouse")
        star = Star.stored(spark, dealt, f"{base}/warehouse")
        star.products, star.sellers = with_short_ids(star.products), with_short_ids(star.sellers)
        star.fact = _dealt_by("customer_id", with_short_ids(star.fact.select(*FACT_COLUMNS)))
        customers = _dealt_by("customer_id", with_short_ids(star.customers.select(*CUSTOMER_COLUMNS)))
        star.customers = customers.withColumn("customer_key", surrogate_key(id_text("customer_id")))
        kept += [star.fact, customers]
        for name, mart in MARTS.items():
            made = mart.make(star, lambda other: read_mart(spark, f"{base}/marts", other), as_of)
            rows.append((name, *store_mart(made, f"{base}/marts", name)))
    finally:
        for df in kept:
            df.unpersist()
    return spark.createDataFrame(rows, "mart_name string, rows_written bigint, partitions bigint")
