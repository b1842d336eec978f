"""Runnable jobs: each takes a session and the folder holding the raw tables, returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each one reads the stored raw tables
and composes the operators into one lazy plan; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import (
    analytics,
    baskets,
    churn_quality,
    complaints,
    delivery,
    demand,
    mart_quality,
    quality,
    reports,
    sellers,
    staging,
    warehouse,
)
from bazaar.operators.marts import churn as churn_mart
from bazaar.operators.marts import cohorts, executive, performance, sales
from bazaar.plans import build, marts
from bazaar.plans.star import Star
from bazaar.session import work_dir
from bazaar.sources import landing, storage
from bazaar.streaming import landing_stream, sales_marts
from bazaar.sources.tables import RawTables, read_table, table_path

# Reference date of the churn features when none is given: the day after the data's last month.
DEFAULT_AS_OF = "2018-10-01"


# --- cleaning ---------------------------------------------------------------------------------


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.clean_orders(RawTables.load(spark, base_dir).orders)


def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.clean_customers(RawTables.load(spark, base_dir).customers)


def clean_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.clean_sellers(RawTables.load(spark, base_dir).sellers)


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.clean_products(RawTables.load(spark, base_dir).products)


def clean_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.clean_order_items(RawTables.load(spark, base_dir).items)


def clean_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.clean_payments(RawTables.load(spark, base_dir).payments)


def clean_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.clean_reviews(RawTables.load(spark, base_dir).reviews)


# --- star schema ------------------------------------------------------------------------------


def date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return Star.load(spark, base_dir).dates


def customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return Star.load(spark, base_dir).customers


def product_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return Star.load(spark, base_dir).products


def seller_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return Star.load(spark, base_dir).sellers


def order_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return Star.load(spark, base_dir).fact


# --- marts ------------------------------------------------------------------------------------


def _daily(star: Star) -> DataFrame:
    return sales.sales_daily(star.fact, star.customers, star.items, star.products)


def _retention(star: Star) -> DataFrame:
    return cohorts.retention_monthly(star.customers, star.fact)


def _cohorts(star: Star) -> DataFrame:
    return cohorts.customer_cohorts(star.customers, star.fact)


def _quarterly(star: Star) -> DataFrame:
    return cohorts.retention_quarterly(star.customers, star.fact)


def _product_perf(star: Star) -> DataFrame:
    return performance.product_performance(star.fact, star.items, star.products, star.sellers)


def sales_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(Star.load(spark, base_dir))


def sales_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_monthly(_daily(Star.load(spark, base_dir)))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cohorts(Star.load(spark, base_dir))


def retention_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return _retention(Star.load(spark, base_dir))


def retention_quarterly(spark: SparkSession, base_dir: str) -> DataFrame:
    return _quarterly(Star.load(spark, base_dir))


def unit_economics(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.unit_economics(_quarterly(Star.load(spark, base_dir)))


def churn_risk(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    star = Star.load(spark, base_dir)
    return churn_mart.churn_risk(star.customers, star.fact, as_of)


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _product_perf(Star.load(spark, base_dir))


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return performance.category_performance(r.items, r.products, r.orders, r.reviews)


def geographic_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    return performance.geographic_performance(star.customers, star.fact)


def executive_summary(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    star = Star.load(spark, base_dir)
    churn = churn_mart.churn_risk(star.customers, star.fact, as_of)
    return executive.executive_summary(
        star.fact, star.customers, star.items, star.products, _quarterly(star), churn
    )


# --- reports ----------------------------------------------------------------------------------


def executive_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.executive_kpis(Star.load(spark, base_dir).fact)


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_revenue(Star.load(spark, base_dir).fact)


def review_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.review_distribution(Star.load(spark, base_dir).fact)


def status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.status_breakdown(Star.load(spark, base_dir).fact)


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    return reports.top_categories(star.fact, star.items, star.products)


def sales_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    return reports.sales_by_state(star.fact, star.customers)


def payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.payment_mix(Star.load(spark, base_dir).fact)


def top_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_sellers(Star.load(spark, base_dir).sellers)


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_summary(Star.load(spark, base_dir).customers)


def customers_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customers_by_state(Star.load(spark, base_dir).customers)


def sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_summary(Star.load(spark, base_dir).fact)


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_customers(Star.load(spark, base_dir).customers)


def health_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.health_scores(Star.load(spark, base_dir).fact)


def delivery_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.delivery_buckets(Star.load(spark, base_dir).fact)


def business_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.business_overview(Star.load(spark, base_dir).fact)


def revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_trend(_daily(Star.load(spark, base_dir)))


def category_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_leaders(_product_perf(Star.load(spark, base_dir)))


def state_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.state_leaders(_daily(Star.load(spark, base_dir)))


def retention_matrix(spark: SparkSession, base_dir: str, since: str = "2017-01-01") -> DataFrame:
    return reports.retention_matrix(_retention(Star.load(spark, base_dir)), since)


def key_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    return reports.key_insights(
        star.customers,
        reports.segment_summary(star.customers),
        reports.category_leaders(_product_perf(star), k=None),
        reports.state_leaders(_daily(star), k=None),
    )


def summary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    return reports.summary_metrics(
        reports.business_overview(star.fact),
        reports.category_leaders(_product_perf(star)),
        reports.state_leaders(_daily(star)),
    )


def cohort_ltv(spark: SparkSession, base_dir: str, since: str = "2017-01-01") -> DataFrame:
    return reports.cohort_ltv(_cohorts(Star.load(spark, base_dir)), since)


def cohort_segment_mix(spark: SparkSession, base_dir: str, since: str = "2017-01-01") -> DataFrame:
    return reports.cohort_segment_mix(_cohorts(Star.load(spark, base_dir)), since)


def retention_curve(spark: SparkSession, base_dir: str, first: str = "2017-01-01", last: str = "2017-06-01") -> DataFrame:
    return reports.retention_curve(_retention(Star.load(spark, base_dir)), first, last)


def cohort_revenue_curve(
    spark: SparkSession, base_dir: str, first: str = "2017-01-01", last: str = "2017-03-01"
) -> DataFrame:
    return reports.cohort_revenue_curve(_retention(Star.load(spark, base_dir)), first, last)


def cohort_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    c, r = _cohorts(star), _retention(star)
    return reports.cohort_alerts(reports.cohort_ltv(c), reports.cohort_segment_mix(c), reports.retention_curve(r))


def trailing_sales(spark: SparkSession, base_dir: str, as_of: str = "2018-10-01") -> DataFrame:
    return reports.trailing_sales(_daily(Star.load(spark, base_dir)), as_of)


def top_products_by_category(spark: SparkSession, base_dir: str, month: str = "2018-08-01") -> DataFrame:
    star = Star.load(spark, base_dir)
    return reports.top_products_by_category(star.fact, star.items, star.products, month)


def sales_by_month_category_state(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    return reports.sales_by_month_category_state(star.fact, star.customers, star.items, star.products)


# --- data-quality checks ----------------------------------------------------------------------


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return RawTables.load(spark, base_dir).by_name()


def not_null_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.not_null_check(_tables(spark, base_dir))


def unique_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unique_check(_tables(spark, base_dir))


def unique_combination_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unique_combination_check(_tables(spark, base_dir))


def relationship_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.relationship_check(_tables(spark, base_dir))


def accepted_values_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.accepted_values_check(_tables(spark, base_dir))


def accepted_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.accepted_range_check(_tables(spark, base_dir))


def expression_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.expression_check(Star.load(spark, base_dir).fact)


def payment_reconciliation(spark: SparkSession, base_dir: str, tolerance: float = 10) -> DataFrame:
    return quality.payment_reconciliation(Star.load(spark, base_dir).fact, tolerance)


def source_freshness(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return quality.source_freshness(read_table(spark, base_dir, "load_ledger"), as_of)


def stale_tables(spark: SparkSession, base_dir: str, as_of: str = "2018-11-15") -> DataFrame:
    return quality.stale_tables(Star.load(spark, base_dir).fact, as_of)


# Columns an analysis of orders needs, and those of them that must never be NULL.
ORDER_REQUIRED = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
)
ORDER_NON_NULL = ("order_id", "customer_id", "order_purchase_timestamp")


def require_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = spark.read.parquet(table_path(base_dir, "orders_raw"))  # as it is, since a column may be missing
    return quality.require_columns(orders, "orders_raw", ORDER_REQUIRED, ORDER_NON_NULL)


def row_count_check(spark: SparkSession, base_dir: str, lo: int = 90000, hi: int = 150000) -> DataFrame:
    r = RawTables.load(spark, base_dir)
    orders = warehouse.known_customer_orders(r.orders, r.customers)
    return quality.row_count_between(orders, "order_fact", lo, hi)


def mostly_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.mostly_check(Star.load(spark, base_dir).fact)


def mean_check(spark: SparkSession, base_dir: str, lo: float = 100, hi: float = 300) -> DataFrame:
    return quality.mean_between(Star.load(spark, base_dir).fact, "total_order_value", lo, hi)


def failure_severity_store(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Grade the payment reconciliation test and store its failing rows under ``store_dir``.

    Without ``store_dir`` the rows go to a new folder under the session's checkpoint folder.
    """
    fact = Star.load(spark, base_dir).fact
    failing = quality.expression_is_true(
        fact, quality.payment_difference(fact) < quality.RECONCILIATION_TOLERANCE
    ).select("order_id", "total_order_value", "total_payment_value")
    target = store_dir or f"{work_dir(spark, 'failures')}/payment_reconciliation"
    return quality.graded_failures(failing, "payment_reconciliation", target)


def run_quality_suites(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.run_suite(
        spark,
        quality.declared_tests(
            quality.TablesOnDemand(lambda table: read_table(spark, base_dir, table, strict=False)),
            lambda: Star.load(spark, base_dir).fact,
        ),
    )


# --- approximate aggregates and models --------------------------------------------------------


def approx_distinct_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return analytics.approx_distinct_buyers(r.orders, r.customers)


def delivery_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return analytics.delivery_time_quantiles(r.orders, r.customers)


def customer_value_clusters(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return analytics.customer_value_clusters(r.orders, r.customers, r.items, as_of)


def churn_model(spark: SparkSession, base_dir: str, cutoff: str = "2018-03-01") -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return analytics.churn_model(r.orders, r.customers, r.items, r.reviews, cutoff)


def churn_model_metrics(spark: SparkSession, base_dir: str, cutoff: str = "2018-04-01") -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return churn_quality.ranking_quality(churn_quality.account_churn(r.orders, r.customers, r.items, r.reviews, cutoff))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return demand.demand_forecast(r.orders, r.items, r.products)


def delivery_promise(spark: SparkSession, base_dir: str, cutoff: str = "2018-04-01 00:00:00") -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return delivery.delivery_promise(r.orders, r.customers, r.items, r.sellers, cutoff)


# --- products, offers and sellers -------------------------------------------------------------


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return baskets.bought_together(r.orders, r.items)


def cross_sell_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return baskets.cross_sell(r.orders, r.customers, r.items)


def complaint_words(spark: SparkSession, base_dir: str) -> DataFrame:
    r = RawTables.load(spark, base_dir)
    return complaints.complaint_words(r.reviews, r.items, r.products)


def seller_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    return sellers.seller_scorecard(star.fact, star.raw.items)


# --- loading landing files --------------------------------------------------------------------


def ingest_landing_files(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the landing manifest's files into raw tables under ``warehouse_dir``; status per file.

    Without ``warehouse_dir`` the tables go to a new folder under the session's checkpoint folder.
    """
    target = warehouse_dir or work_dir(spark, "landing")
    return landing.load_landing(
        spark, read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "load_ledger"), target
    )


# --- stored tables, incremental builds and exports --------------------------------------------


def build_warehouse(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Store the star schema under ``folder`` (default: a new folder under the checkpoint folder)."""
    return build.build_warehouse(spark, RawTables.load(spark, base_dir), folder or work_dir(spark, "warehouse"))


def build_marts(spark: SparkSession, base_dir: str, folder: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the star schema and all marts under ``folder`` (default: a new one under the checkpoint folder)."""
    return marts.build_marts(spark, RawTables.load(spark, base_dir), folder or work_dir(spark, "marts"), as_of)


def run_mart_suites(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Build the marts and run all tests declared on them."""
    root = folder or work_dir(spark, "marts")
    build_marts(spark, base_dir, root)
    return mart_quality.run_tests(spark, lambda mart: marts.read_mart(spark, f"{root}/marts", mart), mart_quality.mart_tests())


UPSERT_COLUMNS = (
    "order_id",
    "order_status",
    "order_purchase_timestamp",
    "total_order_value",
    "total_payment_value",
    "payment_types",
    "review_score",
    "is_on_time_delivery",
    "has_payment_mismatch",
)


def order_fact_upsert(
    spark: SparkSession,
    base_dir: str,
    cutoff: str = "2018-01-01 00:00:00",
    lookback_days: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Store the fact up to ``cutoff``, then bring it up to date with one incremental run."""
    root = folder or work_dir(spark, "upsert")
    raw = RawTables.load(spark, base_dir)
    fact_path = f"{root}/order_fact"
    build.initial_fact(spark, raw, fact_path, cutoff)
    build.upsert_fact(spark, raw, fact_path, f"{root}/_staging", lookback_days)
    return build.stored_fact(spark, fact_path).select(*UPSERT_COLUMNS)


def _landing_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "load_ledger")


def _in_two_parts(files: DataFrame) -> list[DataFrame]:
    """Waiting files in order of arrival, the earlier half and the later. Files that arrived together stay so."""
    arrived = F.unix_micros(F.col("arrived_at").cast("timestamp"))
    middle = files.agg(F.percentile_approx(arrived, 0.5)).first()[0]
    return [files.where(arrived <= middle), files.where(arrived > middle)] if middle is not None else [files]


def current_orders_upsert(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Load all waiting landing files, older ones first, and keep the latest version of every order."""
    wh = folder or work_dir(spark, "current-orders")
    files, ledger = _landing_inputs(spark, base_dir)
    for part in _in_two_parts(files):
        landing_stream.process_batch(spark, part, ledger, wh, [landing_stream.merge_current_orders])
    return landing_stream.current_orders(spark, wh)


def streaming_daily_sales(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Load all waiting landing files, older ones first, and bring daily order counts and revenue up to date."""
    wh = folder or work_dir(spark, "daily-sales")
    files, ledger = _landing_inputs(spark, base_dir)
    steps = [landing_stream.merge_current_orders, landing_stream.refresh_daily_sales]
    for part in _in_two_parts(files):
        landing_stream.process_batch(spark, part, ledger, wh, steps)
    return landing_stream.daily_sales(spark, wh)


def incremental_fact_refresh(
    spark: SparkSession, base_dir: str, lookback_days: int = 0, folder: str | None = None
) -> DataFrame:
    """Replay the landing batches, refreshing the stored fact incrementally after each one."""
    wh = folder or work_dir(spark, "fact-refresh")
    files, ledger = _landing_inputs(spark, base_dir)

    def refresh(s: SparkSession, w: str, _loaded: DataFrame) -> None:
        landing_stream.refresh_fact(s, w, lookback_days)

    landing_stream.replay_batches(spark, files, ledger, wh, [landing_stream.merge_current_orders, refresh])
    return storage.read_or_empty(
        spark,
        f"{wh}/{landing_stream.ORDER_FACT}",
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, total_order_value decimal(18,2), "
        "total_payment_value decimal(18,2), review_score double, has_payment_mismatch boolean",
    )


def incremental_sales_marts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Replay the landing batches, bringing the stored sales marts up to date after each; the monthly mart."""
    wh = folder or work_dir(spark, "sales-marts")
    files, ledger = _landing_inputs(spark, base_dir)
    products = RawTables.load(spark, base_dir).products

    def refresh(s: SparkSession, w: str, _loaded: DataFrame) -> None:
        sales_marts.refresh(s, w, products)

    landing_stream.replay_batches(spark, files, ledger, wh, [refresh])
    return sales_marts.read_mart(spark, wh, sales_marts.MONTHLY).drop(sales_marts.MONTH)


def backup_tables(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Export every raw table as gzip CSV with a header under ``<folder>/raw/<table>/``."""
    target = folder or work_dir(spark, "backup")
    return storage.backup_tables(RawTables.load(spark, base_dir).by_name(), target)


def export_results(
    spark: SparkSession, base_dir: str, folder: str | None = None, formats=("csv", "parquet", "xlsx")
) -> DataFrame:
    """Write the sales-by-state report as CSV and Parquet; other formats are skipped."""
    target = folder or work_dir(spark, "export")
    return storage.export(sales_by_state(spark, base_dir), target, "sales_by_state", formats)


def table_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, columns, schema, stored bytes and last change per raw table."""
    from bazaar.sources.schemas import RAW_TABLES
    return storage.table_statistics({t: spark.read.parquet(table_path(base_dir, t)) for t in RAW_TABLES})


def with_landed(raw: RawTables, landed: RawTables) -> RawTables:
    """The raw tables with what landed since: landed orders and customers replace those of the same id,
    and landed items, payments and reviews replace all of their order's.
    """

    def newer(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
        return old.join(new.select(key).distinct(), key, "left_anti").select(*old.columns).unionByName(new)

    return RawTables(
        orders=newer(raw.orders, landed.orders, "order_id"),
        customers=newer(raw.customers, landed.customers, "customer_id"),
        items=newer(raw.items, landed.items, "order_id"),
        payments=newer(raw.payments, landed.payments, "order_id"),
        reviews=newer(raw.reviews, landed.reviews, "order_id"),
        products=raw.products,
        sellers=raw.sellers,
    )


def nightly_refresh(
    spark: SparkSession, base_dir: str, folder: str | None = None, as_of: str | None = None
) -> DataFrame:
    """The daily run: freshness gate, landing load, star build, marts, declared tests; a report.

    Returns one row per step with its status and a row count or failure count, so a scheduler
    can alert on it. The run stops at the gate if a source has sent no file lately,
    as seen at ``as_of`` or else when the last file of any source came. The star schema
    is built from the raw tables together with the files that landed.
    """
    root = (folder or work_dir(spark, "nightly")).rstrip("/")
    report: list[tuple[str, str, int]] = []

    def record(step: str, status: str, n: int) -> None:
        report.append((step, status, int(n)))

    def reported() -> DataFrame:
        return spark.createDataFrame(report, "step string, status string, rows bigint")

    files, ledger = _landing_inputs(spark, base_dir)
    fresh = quality.source_freshness(landing.waiting_as_loads(files), as_of)
    stale = fresh.filter(F.col("status") == "error").count()
    record("freshness_gate", "fail" if stale else "pass", stale)
    if stale:
        return reported()
    loads = landing_stream.process_batch(
        spark, files, ledger, f"{root}/landing", [landing_stream.merge_current_orders]
    )
    failed = loads.filter(F.col("status") == "failed").count()
    record("landing_load", "warn" if failed else "pass", loads.filter(F.col("status") == "loaded").count())
    raw = with_landed(RawTables.load(spark, base_dir), landing_stream.current_state(spark, f"{root}/landing"))
    for table, df in raw.by_name().items():
        df.write.mode("overwrite").parquet(table_path(f"{root}/raw", table))
    raw = RawTables.load(spark, f"{root}/raw")
    for name, rows, _ in marts.build_marts(spark, raw, root, DEFAULT_AS_OF).collect():  # a row for each mart
        record(f"mart:{name}", "pass", rows)
    star = Star.stored(spark, raw, f"{root}/warehouse")
    record("build_warehouse", "pass", star.fact.count())
    suites = {
        "tests": quality.run_suite(spark, quality.declared_tests(raw.by_name(), lambda: star.fact)),
        "mart_tests": mart_quality.run_tests(spark, lambda mart: marts.read_mart(spark, f"{root}/marts", mart), mart_quality.mart_tests()),
    }
    for suite, results in suites.items():
        found = {r["status"]: r["count"] for r in results.groupBy("status").count().collect()}
        for status in ("fail", "warn", "error"):
            n = found.get(status, 0)
            record(f"{suite}:{status}", "fail" if (status == "fail" and n) else "pass", n)
    return reported()
