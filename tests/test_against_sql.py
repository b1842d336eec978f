"""Every job that SQL can state is compared with independent DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from bazaar.operators import offers_sql, quality_sql, reports_sql, warehouse_sql
from bazaar.plans import jobs
from tests.compare import compare

CASES = {
    "complaint_words": offers_sql.COMPLAINT_WORDS_SQL,
    "bought_together": offers_sql.BOUGHT_TOGETHER_SQL,
    "cross_sell_recommendations": offers_sql.CROSS_SELL_SQL,
    "seller_scorecard": offers_sql.SELLER_SCORECARD_SQL,
    "clean_orders": warehouse_sql.CLEAN_ORDERS_SQL,
    "clean_customers": warehouse_sql.CLEAN_CUSTOMERS_SQL,
    "clean_sellers": warehouse_sql.CLEAN_SELLERS_SQL,
    "clean_products": warehouse_sql.CLEAN_PRODUCTS_SQL,
    "clean_order_items": warehouse_sql.CLEAN_ORDER_ITEMS_SQL,
    "clean_payments": warehouse_sql.CLEAN_PAYMENTS_SQL,
    "clean_reviews": warehouse_sql.CLEAN_REVIEWS_SQL,
    "date_dimension": warehouse_sql.DATE_DIMENSION_SQL,
    "customer_dimension": warehouse_sql.CUSTOMER_DIMENSION_SQL,
    "product_dimension": warehouse_sql.PRODUCT_DIMENSION_SQL,
    "seller_dimension": warehouse_sql.SELLER_DIMENSION_SQL,
    "order_fact": warehouse_sql.ORDER_FACT_SQL,
    "executive_kpis": reports_sql.EXECUTIVE_KPIS_SQL,
    "monthly_revenue": reports_sql.MONTHLY_REVENUE_SQL,
    "review_distribution": reports_sql.REVIEW_DISTRIBUTION_SQL,
    "status_breakdown": reports_sql.STATUS_BREAKDOWN_SQL,
    "top_categories": reports_sql.TOP_CATEGORIES_SQL,
    "sales_by_state": reports_sql.SALES_BY_STATE_SQL,
    "payment_mix": reports_sql.PAYMENT_MIX_SQL,
    "top_sellers": reports_sql.TOP_SELLERS_SQL,
    "segment_summary": reports_sql.SEGMENT_SUMMARY_SQL,
    "customers_by_state": reports_sql.CUSTOMERS_BY_STATE_SQL,
    "sentiment_summary": reports_sql.SENTIMENT_SUMMARY_SQL,
    "top_customers": reports_sql.TOP_CUSTOMERS_SQL,
    "health_scores": reports_sql.HEALTH_SCORES_SQL,
    "delivery_buckets": reports_sql.DELIVERY_BUCKETS_SQL,
    "business_overview": reports_sql.BUSINESS_OVERVIEW_SQL,
    "sales_by_month_category_state": reports_sql.SALES_BY_MONTH_CATEGORY_STATE_SQL,
    "top_products_by_category": reports_sql.TOP_PRODUCTS_BY_CATEGORY_SQL,
    "not_null_check": quality_sql.NOT_NULL_CHECK_SQL,
    "unique_check": quality_sql.UNIQUE_CHECK_SQL,
    "unique_combination_check": quality_sql.UNIQUE_COMBINATION_CHECK_SQL,
    "relationship_check": quality_sql.RELATIONSHIP_CHECK_SQL,
    "accepted_values_check": quality_sql.ACCEPTED_VALUES_CHECK_SQL,
    "accepted_range_check": quality_sql.ACCEPTED_RANGE_CHECK_SQL,
    "expression_check": quality_sql.EXPRESSION_CHECK_SQL,
    "payment_reconciliation": quality_sql.PAYMENT_RECONCILIATION_SQL,
    "source_freshness": quality_sql.SOURCE_FRESHNESS_SQL,
    "stale_tables": quality_sql.STALE_TABLES_SQL,
    "row_count_check": quality_sql.ROW_COUNT_CHECK_SQL,
    "mean_check": quality_sql.MEAN_CHECK_SQL,
    "mostly_check": quality_sql.MOSTLY_CHECK_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    ok, why = compare(df, CASES[name], sf001)
    assert ok, why
