"""Independent DuckDB SQL for the reports, built on the order-fact CTE.

Rounding is written as a cast to a wide decimal followed by ``round``, which rounds ties away from
zero in DuckDB, as the Spark operators do.
"""

from bazaar.operators.warehouse_sql import CUSTOMER_DIMENSION_SQL, FACT_CTE, PRODUCT_DIMENSION_SQL, SELLER_DIMENSION_SQL


def _r(expr: str, places: int = 2) -> str:
    return f"round(CAST({expr} AS DECIMAL(38,10)), {places})::DOUBLE"


def _money(expr: str) -> str:
    return f"round(CAST({expr} AS DECIMAL(38,10)), 2)::DECIMAL(18,2)"


_STAR = f"WITH {FACT_CTE}, dc AS ({CUSTOMER_DIMENSION_SQL}), dp AS ({PRODUCT_DIMENSION_SQL})"

EXECUTIVE_KPIS_SQL = f"""
WITH {FACT_CTE}
SELECT count(*)::BIGINT AS total_orders, count(DISTINCT customer_id)::BIGINT AS total_customers,
       {_money('sum(total_order_value)')} AS total_revenue, {_r('avg(total_order_value)')} AS avg_order_value,
       {_r('avg(review_score)')} AS avg_review_score,
       100.0 * count(*) FILTER (WHERE is_on_time_delivery) / nullif(count(*), 0) AS on_time_pct
FROM fact WHERE order_status = 'delivered'
"""

MONTHLY_REVENUE_SQL = f"""
WITH {FACT_CTE}
SELECT strftime(order_purchase_date, '%Y-%m') AS month, count(*)::BIGINT AS orders,
       {_money('sum(total_order_value)')} AS revenue
FROM fact WHERE order_status = 'delivered' GROUP BY 1
"""

REVIEW_DISTRIBUTION_SQL = f"""
WITH {FACT_CTE}
SELECT review_score, count(*)::BIGINT AS count FROM fact WHERE review_score IS NOT NULL GROUP BY 1
"""

STATUS_BREAKDOWN_SQL = f"""
WITH {FACT_CTE}
SELECT order_status, count(*)::BIGINT AS count,
       {_r('100.0 * count(*) / sum(count(*)) OVER ()')} AS percentage
FROM fact GROUP BY 1
"""

TOP_CATEGORIES_SQL = f"""
WITH {FACT_CTE},
pairs AS (
  SELECT DISTINCT i.order_id, coalesce(p.product_category_name, 'uncategorized') AS category
  FROM order_items_raw i JOIN products_raw p USING (product_id)
)
SELECT category, count(*)::BIGINT AS orders, {_money('sum(f.total_order_value)')} AS revenue,
       {_r('avg(f.total_order_value)')} AS avg_order_value
FROM pairs JOIN fact f USING (order_id) WHERE f.order_status = 'delivered'
GROUP BY category ORDER BY revenue DESC, category ASC LIMIT 15
"""

SALES_BY_STATE_SQL = f"""
{_STAR}
SELECT dc.customer_state AS state, count(*)::BIGINT AS orders, {_money('sum(f.total_order_value)')} AS revenue
FROM fact f JOIN dc USING (customer_id) WHERE f.order_status = 'delivered' GROUP BY 1
"""

PAYMENT_MIX_SQL = f"""
WITH {FACT_CTE}
SELECT payment_types, count(*)::BIGINT AS orders, {_money('sum(total_payment_value)')} AS total_paid,
       {_r('avg(max_installments)')} AS avg_installments
FROM fact WHERE order_status = 'delivered' AND payment_types IS NOT NULL
GROUP BY 1 ORDER BY orders DESC, payment_types ASC LIMIT 10
"""

TOP_SELLERS_SQL = f"""
WITH ds AS ({SELLER_DIMENSION_SQL})
SELECT seller_id, seller_city, seller_state, total_orders, total_revenue, unique_products_sold, seller_tier
FROM ds WHERE total_orders > 0 ORDER BY total_revenue DESC, seller_id ASC LIMIT 20
"""

SEGMENT_SUMMARY_SQL = f"""
WITH dc AS ({CUSTOMER_DIMENSION_SQL})
SELECT customer_segment, count(*)::BIGINT AS customers, {_r('avg(total_orders)')} AS avg_orders,
       {_r('avg(total_orders * 150.0)')} AS estimated_ltv, {_r('avg(avg_review_score)')} AS avg_rating
FROM dc WHERE total_orders > 0 GROUP BY 1
"""

CUSTOMERS_BY_STATE_SQL = f"""
WITH dc AS ({CUSTOMER_DIMENSION_SQL})
SELECT customer_state, count(*)::BIGINT AS customers, {_r('avg(total_orders)')} AS avg_orders_per_customer
FROM dc WHERE total_orders > 0 GROUP BY 1 ORDER BY customers DESC, customer_state ASC NULLS LAST LIMIT 15
"""

SENTIMENT_SUMMARY_SQL = f"""
WITH {FACT_CTE}
SELECT review_sentiment, count(*)::BIGINT AS count, {_r('avg(review_score)')} AS avg_score,
       {_r('100.0 * count(*) / sum(count(*)) OVER ()')} AS percentage,
       (CASE review_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 2 WHEN 'negative' THEN 3 END)::INT AS sort_order
FROM fact WHERE review_sentiment IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_SQL = f"""
WITH dc AS ({CUSTOMER_DIMENSION_SQL})
SELECT customer_id, customer_city, customer_state, total_orders, delivered_orders, avg_review_score, customer_segment
FROM dc WHERE total_orders > 0 ORDER BY total_orders DESC, customer_id ASC LIMIT 25
"""

HEALTH_SCORES_SQL = f"""
WITH {FACT_CTE},
a AS (
  SELECT count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE has_data_quality_issue)::DOUBLE AS qi,
         count(*) FILTER (WHERE has_payment_mismatch)::DOUBLE AS pm,
         count(*) FILTER (WHERE review_score IS NULL)::DOUBLE AS mr,
         count(*) FILTER (WHERE is_delivered)::DOUBLE AS dl,
         avg(delivery_days) AS ad
  FROM fact
)
SELECT 'total_orders' AS metric, n AS value FROM a
UNION ALL SELECT 'quality_issues', qi FROM a
UNION ALL SELECT 'payment_mismatches', pm FROM a
UNION ALL SELECT 'missing_reviews', mr FROM a
UNION ALL SELECT 'delivered_orders', dl FROM a
UNION ALL SELECT 'data_quality_score', 100.0 * (1 - qi / nullif(n, 0)) FROM a
UNION ALL SELECT 'review_completeness', 100.0 * (1 - mr / nullif(n, 0)) FROM a
UNION ALL SELECT 'payment_accuracy', 100.0 * (1 - pm / nullif(n, 0)) FROM a
UNION ALL SELECT 'delivery_rate', 100.0 * dl / nullif(n, 0) FROM a
UNION ALL SELECT 'avg_delivery_days', {_r('ad')} FROM a
"""

DELIVERY_BUCKETS_SQL = f"""
WITH {FACT_CTE},
b AS (
  SELECT CASE WHEN delivery_days <= 7 THEN '≤7 days' WHEN delivery_days <= 14 THEN '8-14 days'
              WHEN delivery_days <= 21 THEN '15-21 days' WHEN delivery_days <= 30 THEN '22-30 days'
              ELSE '>30 days' END AS delivery_bucket,
         CASE WHEN delivery_days <= 7 THEN 1 WHEN delivery_days <= 14 THEN 2 WHEN delivery_days <= 21 THEN 3
              WHEN delivery_days <= 30 THEN 4 ELSE 5 END AS bucket_order,
         review_score
  FROM fact WHERE is_delivered AND delivery_days IS NOT NULL
)
SELECT delivery_bucket, count(*)::BIGINT AS orders, {_r('avg(review_score)')} AS avg_review, bucket_order::INT AS bucket_order
FROM b GROUP BY 1, 4
"""

BUSINESS_OVERVIEW_SQL = f"""
WITH {FACT_CTE}
SELECT count(*)::BIGINT AS total_orders, count(DISTINCT customer_id)::BIGINT AS total_customers,
       {_money('sum(total_order_value)')} AS total_revenue, {_r('avg(total_order_value)')} AS avg_order_value,
       {_r('avg(review_score)')} AS avg_review_score, min(order_purchase_date) AS first_order_date,
       max(order_purchase_date) AS last_order_date,
       date_diff('day', min(order_purchase_date), max(order_purchase_date))::BIGINT AS days_of_data
FROM fact WHERE order_status = 'delivered'
"""

SALES_BY_MONTH_CATEGORY_STATE_SQL = f"""
{_STAR}
SELECT date_trunc('month', f.order_purchase_date)::DATE AS month, dp.product_category_name_en, dc.customer_state,
       count(DISTINCT f.order_id)::BIGINT AS orders, sum(f.total_order_value)::DECIMAL(18,2) AS revenue,
       avg(f.review_score) AS avg_review
FROM fact f JOIN dc USING (customer_id) JOIN order_items_raw i ON i.order_id = f.order_id
     JOIN dp ON dp.product_id = i.product_id
WHERE f.order_status = 'delivered' GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH {FACT_CTE},
per AS (
  SELECT coalesce(p.product_category_name, 'uncategorized') AS product_category, i.product_id,
         sum(i.price + i.freight_value)::DECIMAL(18,2) AS total_revenue, count(DISTINCT i.order_id)::BIGINT AS total_orders
  FROM order_items_raw i JOIN fact f USING (order_id) JOIN products_raw p ON p.product_id = i.product_id
  WHERE f.order_status <> 'canceled' AND date_trunc('month', f.order_purchase_date) = DATE '2018-08-01'
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY total_revenue DESC NULLS LAST, product_id)::INT
         AS category_revenue_rank
  FROM per
)
SELECT * FROM ranked WHERE category_revenue_rank <= 10
"""
