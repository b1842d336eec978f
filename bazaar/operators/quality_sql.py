"""Independent DuckDB SQL for the declared data tests over the raw tables and the order fact."""

from bazaar.operators.warehouse_sql import FACT_CTE

NOT_NULL_CHECK_SQL = """
WITH c AS (
  SELECT 'orders_raw' t, 'order_id' c, count(*) FILTER (WHERE order_id IS NULL) n FROM orders_raw
  UNION ALL SELECT 'orders_raw', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM orders_raw
  UNION ALL SELECT 'orders_raw', 'order_status', count(*) FILTER (WHERE order_status IS NULL) FROM orders_raw
  UNION ALL SELECT 'orders_raw', 'order_purchase_timestamp', count(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM orders_raw
  UNION ALL SELECT 'customers_raw', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customers_raw
  UNION ALL SELECT 'customers_raw', 'customer_unique_id', count(*) FILTER (WHERE customer_unique_id IS NULL) FROM customers_raw
  UNION ALL SELECT 'customers_raw', 'customer_state', count(*) FILTER (WHERE customer_state IS NULL) FROM customers_raw
  UNION ALL SELECT 'order_items_raw', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items_raw
  UNION ALL SELECT 'order_items_raw', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM order_items_raw
  UNION ALL SELECT 'order_items_raw', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_items_raw
  UNION ALL SELECT 'order_items_raw', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM order_items_raw
  UNION ALL SELECT 'order_items_raw', 'price', count(*) FILTER (WHERE price IS NULL) FROM order_items_raw
  UNION ALL SELECT 'order_items_raw', 'freight_value', count(*) FILTER (WHERE freight_value IS NULL) FROM order_items_raw
  UNION ALL SELECT 'order_payments_raw', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_payments_raw
  UNION ALL SELECT 'order_payments_raw', 'payment_sequential', count(*) FILTER (WHERE payment_sequential IS NULL) FROM order_payments_raw
  UNION ALL SELECT 'order_payments_raw', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL) FROM order_payments_raw
  UNION ALL SELECT 'order_payments_raw', 'payment_value', count(*) FILTER (WHERE payment_value IS NULL) FROM order_payments_raw
  UNION ALL SELECT 'order_reviews_raw', 'review_id', count(*) FILTER (WHERE review_id IS NULL) FROM order_reviews_raw
  UNION ALL SELECT 'order_reviews_raw', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_reviews_raw
  UNION ALL SELECT 'order_reviews_raw', 'review_score', count(*) FILTER (WHERE review_score IS NULL) FROM order_reviews_raw
  UNION ALL SELECT 'products_raw', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products_raw
  UNION ALL SELECT 'sellers_raw', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM sellers_raw
  UNION ALL SELECT 'sellers_raw', 'seller_state', count(*) FILTER (WHERE seller_state IS NULL) FROM sellers_raw
)
SELECT t AS table_name, c AS column_name, n::BIGINT AS null_rows, n = 0 AS passed FROM c
"""

UNIQUE_CHECK_SQL = """
SELECT 'orders_raw' AS table_name, 'order_id' AS column_name, order_id AS value, count(*)::BIGINT AS occurrences
FROM orders_raw WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'customers_raw', 'customer_id', customer_id, count(*) FROM customers_raw
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'products_raw', 'product_id', product_id, count(*) FROM products_raw
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'sellers_raw', 'seller_id', seller_id, count(*) FROM sellers_raw
WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
"""

UNIQUE_COMBINATION_CHECK_SQL = """
SELECT 'order_items_raw' AS table_name, order_id AS key_1, order_item_id::BIGINT AS key_2, count(*)::BIGINT AS occurrences
FROM order_items_raw GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'order_payments_raw', order_id, payment_sequential::BIGINT, count(*)
FROM order_payments_raw GROUP BY order_id, payment_sequential HAVING count(*) > 1
"""

RELATIONSHIP_CHECK_SQL = """
SELECT 'orders_raw' AS child_table, 'customer_id' AS child_column, customer_id AS value, count(*)::BIGINT AS child_rows
FROM orders_raw WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_raw WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'order_items_raw', 'order_id', order_id, count(*) FROM order_items_raw
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_raw WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_payments_raw', 'order_id', order_id, count(*) FROM order_payments_raw
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_raw WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_reviews_raw', 'order_id', order_id, count(*) FROM order_reviews_raw
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_raw WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_items_raw', 'product_id', product_id, count(*) FROM order_items_raw
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products_raw WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'order_items_raw', 'seller_id', seller_id, count(*) FROM order_items_raw
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers_raw WHERE seller_id IS NOT NULL) GROUP BY seller_id
"""

ACCEPTED_VALUES_CHECK_SQL = """
SELECT 'orders_raw' AS table_name, 'order_status' AS column_name, order_status AS value, count(*)::BIGINT AS rows
FROM orders_raw
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
GROUP BY order_status
UNION ALL
SELECT 'order_payments_raw', 'payment_type', t, count(*)
FROM (SELECT lower(regexp_replace(payment_type, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS t FROM order_payments_raw)
WHERE t IS NOT NULL AND t NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
GROUP BY t
"""

ACCEPTED_RANGE_CHECK_SQL = """
WITH c AS (
  SELECT 'delivery_days' AS check_name, count(*) FILTER (
    WHERE date_sub('day', order_purchase_timestamp, order_delivered_customer_date) NOT BETWEEN 0 AND 365) AS failures
  FROM orders_raw WHERE order_delivered_customer_date IS NOT NULL
  UNION ALL SELECT 'price', count(*) FILTER (WHERE price NOT BETWEEN 0 AND 10000) FROM order_items_raw
  UNION ALL SELECT 'freight_value', count(*) FILTER (WHERE freight_value NOT BETWEEN 0 AND 1000) FROM order_items_raw
  UNION ALL SELECT 'payment_value', count(*) FILTER (WHERE payment_value NOT BETWEEN 0 AND 100000) FROM order_payments_raw
  UNION ALL SELECT 'product_weight_g', count(*) FILTER (WHERE product_weight_g NOT BETWEEN 0 AND 100000) FROM products_raw
  UNION ALL SELECT 'review_score', count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) FROM order_reviews_raw
)
SELECT check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM c
"""

EXPRESSION_CHECK_SQL = f"""
WITH {FACT_CTE}
SELECT order_id, total_order_value, total_payment_value FROM fact
WHERE NOT coalesce(abs(total_payment_value - total_order_value) < 10 OR has_payment_mismatch, true)
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {FACT_CTE}
SELECT order_id, total_order_value, total_payment_value,
       abs(total_payment_value - total_order_value)::DECIMAL(18,2) AS difference
FROM fact
WHERE order_status NOT IN ('canceled', 'unavailable') AND abs(total_payment_value - total_order_value) >= 10
"""

SOURCE_FRESHNESS_SQL = """
WITH ref AS (SELECT max(load_timestamp) AS as_of FROM load_ledger),
t AS (
  SELECT table_name, max(load_timestamp) FILTER (WHERE status = 'SUCCESS') AS last_loaded
  FROM load_ledger GROUP BY table_name
)
SELECT table_name, last_loaded, date_sub('hour', last_loaded, as_of)::BIGINT AS hours_since,
       CASE WHEN last_loaded IS NULL THEN 'error'
            WHEN date_sub('hour', last_loaded, as_of) <= 24 THEN 'pass'
            WHEN date_sub('hour', last_loaded, as_of) <= 48 THEN 'warn' ELSE 'error' END AS status
FROM t, ref
"""

STALE_TABLES_SQL = f"""
WITH {FACT_CTE},
m AS (SELECT max(order_purchase_timestamp) AS last_updated FROM fact)
SELECT 'order_fact' AS table_name, last_updated,
       date_diff('day', CAST(last_updated AS DATE), DATE '2018-11-15')::BIGINT AS days_since_last_update
FROM m WHERE date_diff('day', CAST(last_updated AS DATE), DATE '2018-11-15') > 30
"""

ROW_COUNT_CHECK_SQL = """
WITH n AS (
  SELECT count(DISTINCT order_id) AS c FROM orders_raw WHERE customer_id IN (SELECT customer_id FROM customers_raw)
)
SELECT 'order_fact' AS table_name, c::BIGINT AS row_count, 90000::BIGINT AS lo, 150000::BIGINT AS hi,
       c BETWEEN 90000 AND 150000 AS passed
FROM n
"""

MEAN_CHECK_SQL = f"""
WITH {FACT_CTE}
SELECT 'total_order_value' AS column_name, avg(total_order_value)::DOUBLE AS mean, 100.0::DOUBLE AS lo,
       300.0::DOUBLE AS hi, coalesce(avg(total_order_value) BETWEEN 100 AND 300, false) AS passed
FROM fact
"""

MOSTLY_CHECK_SQL = f"""
WITH {FACT_CTE},
c AS (
  SELECT 'total_order_value' AS column_name, count(total_order_value) AS checked,
         count(*) FILTER (WHERE total_order_value BETWEEN 0 AND 100000) AS compliant, 0.99 AS mostly FROM fact
  UNION ALL SELECT 'review_score', count(review_score),
         count(*) FILTER (WHERE review_score BETWEEN 1 AND 5), 0.95 FROM fact
  UNION ALL SELECT 'delivery_days', count(delivery_days),
         count(*) FILTER (WHERE delivery_days BETWEEN 0 AND 365), 0.99 FROM fact
)
SELECT column_name, checked::BIGINT AS checked, compliant::BIGINT AS compliant,
       compliant::DOUBLE / nullif(checked, 0) AS share,
       CASE WHEN checked = 0 THEN true ELSE compliant::DOUBLE / checked >= mostly END AS passed
FROM c
"""
