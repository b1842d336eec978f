"""Independent DuckDB SQL for the cleaning operators and the star schema.

Each constant computes, from the raw tables registered as views under their own names, the same
result as the Spark operator of the same name; the tests compare the two row for row.
"""

# Whitespace trimming and sentiment, as DuckDB expressions.
_TRIM = "regexp_replace({c}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"
_SENTIMENT = (
    "CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral' ELSE 'negative' END"
)

CLEAN_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       date_sub('day', order_purchase_timestamp, order_delivered_customer_date)::BIGINT AS delivery_days,
       date_sub('day', order_estimated_delivery_date, order_delivered_customer_date)::BIGINT AS delivery_delay_days,
       order_delivered_customer_date IS NOT NULL AS is_delivered,
       coalesce(order_status = 'delivered' AND order_delivered_customer_date IS NULL, false) AS has_data_quality_issue
FROM orders_raw
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       lower({_TRIM.format(c='customer_city')}) AS customer_city,
       upper({_TRIM.format(c='customer_state')}) AS customer_state,
       (customer_city IS NULL OR customer_state IS NULL) AS has_missing_location
FROM customers_raw
"""

CLEAN_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix,
       lower({_TRIM.format(c='seller_city')}) AS seller_city,
       upper({_TRIM.format(c='seller_state')}) AS seller_state,
       (seller_city IS NULL OR seller_state IS NULL) AS has_missing_location
FROM sellers_raw
"""

CLEAN_PRODUCTS_SQL = """
SELECT product_id, product_category_name AS product_category_name_pt,
       coalesce(product_category_name, 'uncategorized') AS product_category_name_en,
       product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3,
       product_category_name IS NULL AS has_missing_category,
       (product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL
        OR product_width_cm IS NULL) AS has_missing_dimensions
FROM products_raw
"""

CLEAN_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       (price + freight_value)::DECIMAL(18,2) AS total_item_value,
       (coalesce(price < 0, false) OR coalesce(freight_value < 0, false)) AS has_negative_values
FROM order_items_raw
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential, lower({_TRIM.format(c='payment_type')}) AS payment_type,
       payment_installments, payment_value,
       coalesce(payment_value < 0, false) AS has_negative_value,
       coalesce(payment_installments < 1, false) AS has_invalid_installments
FROM order_payments_raw
"""

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp,
       {_SENTIMENT} AS review_sentiment,
       coalesce(length(review_comment_message), 0)::BIGINT AS comment_length,
       coalesce(review_comment_message IS NOT NULL AND review_comment_message <> '', false) AS has_comment,
       coalesce(review_score < 1 OR review_score > 5, false) AS has_invalid_score
FROM order_reviews_raw
"""

DATE_DIMENSION_SQL = """
WITH b AS (
  SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo, max(CAST(order_purchase_timestamp AS DATE)) AS hi
  FROM orders_raw
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b
)
SELECT md5(strftime(d, '%Y-%m-%d')) AS date_key, d AS date_day,
       year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       CAST(strftime(d, '%U') AS INT) AS week_of_year,
       (dayofweek(d) + 1)::INT AS day_of_week, dayofyear(d)::INT AS day_of_year, day(d)::INT AS day_of_month,
       strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_name_short,
       strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_name_short,
       strftime(d, '%Y-%m') AS year_month, year(d)::VARCHAR || '-Q' || quarter(d)::VARCHAR AS year_quarter,
       dayofweek(d) IN (0, 6) AS is_weekend, dayofweek(d) NOT IN (0, 6) AS is_weekday,
       day(d) = 1 AS is_month_start, d = last_day(d) AS is_month_end,
       CAST(d - INTERVAL 1 DAY AS DATE) AS previous_day, CAST(d + INTERVAL 1 DAY AS DATE) AS next_day,
       CAST(d - INTERVAL 7 DAY AS DATE) AS same_day_last_week,
       CAST(d - INTERVAL 1 MONTH AS DATE) AS same_day_last_month,
       CAST(d - INTERVAL 1 YEAR AS DATE) AS same_day_last_year
FROM days
"""

# Distinct orders with cleaned measures; the building block of the dimensions and the fact.
ORDERS_CTE = """
ord AS (
  SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
         date_sub('day', order_purchase_timestamp, order_delivered_customer_date)::BIGINT AS delivery_days,
         date_sub('day', order_estimated_delivery_date, order_delivered_customer_date)::BIGINT AS delivery_delay_days
  FROM orders_raw
),
rev AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_message FROM order_reviews_raw)
"""

CUSTOMER_DIMENSION_SQL = f"""
WITH {ORDERS_CTE},
os AS (
  SELECT customer_id, count(*) AS total_orders, min(order_purchase_timestamp) AS first_order_date,
         max(order_purchase_timestamp) AS last_order_date, avg(delivery_days) AS avg_delivery_days,
         count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
         count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders
  FROM ord GROUP BY customer_id
),
rs AS (
  SELECT o.customer_id, avg(r.review_score) AS avg_review_score, count(DISTINCT r.review_id) AS total_reviews
  FROM rev r JOIN ord o USING (order_id) GROUP BY o.customer_id
)
SELECT md5(c.customer_id) AS customer_key, c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix,
       lower({_TRIM.format(c='c.customer_city')}) AS customer_city,
       upper({_TRIM.format(c='c.customer_state')}) AS customer_state,
       coalesce(os.total_orders, 0)::BIGINT AS total_orders, os.first_order_date, os.last_order_date,
       os.avg_delivery_days::DOUBLE AS avg_delivery_days,
       coalesce(os.delivered_orders, 0)::BIGINT AS delivered_orders,
       coalesce(os.canceled_orders, 0)::BIGINT AS canceled_orders,
       rs.avg_review_score::DOUBLE AS avg_review_score, coalesce(rs.total_reviews, 0)::BIGINT AS total_reviews,
       CASE WHEN coalesce(os.total_orders, 0) >= 3 THEN 'loyal' WHEN os.total_orders = 2 THEN 'repeat'
            WHEN os.total_orders = 1 THEN 'one_time' ELSE 'unknown' END AS customer_segment,
       (c.customer_city IS NULL OR c.customer_state IS NULL) AS has_missing_location
FROM customers_raw c LEFT JOIN os USING (customer_id) LEFT JOIN rs USING (customer_id)
"""

PRODUCT_DIMENSION_SQL = f"""
WITH rev AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews_raw),
st AS (
  SELECT product_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold,
         sum(price) AS total_revenue, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
         sum(freight_value) AS total_freight
  FROM order_items_raw GROUP BY product_id
),
rs AS (
  SELECT i.product_id, avg(r.review_score) AS avg_review_score, count(DISTINCT r.review_id) AS total_reviews
  FROM order_items_raw i JOIN rev r USING (order_id) GROUP BY i.product_id
),
p AS ({CLEAN_PRODUCTS_SQL})
SELECT md5(p.product_id) AS product_key, p.product_id, p.product_category_name_pt, p.product_category_name_en,
       p.product_weight_g, p.product_volume_cm3,
       coalesce(st.total_orders, 0)::BIGINT AS total_orders, coalesce(st.total_items_sold, 0)::BIGINT AS total_items_sold,
       coalesce(st.total_revenue, 0)::DECIMAL(18,2) AS total_revenue, st.avg_price::DOUBLE AS avg_price,
       st.min_price::DECIMAL(18,2) AS min_price, st.max_price::DECIMAL(18,2) AS max_price,
       coalesce(st.total_freight, 0)::DECIMAL(18,2) AS total_freight,
       rs.avg_review_score::DOUBLE AS avg_review_score, coalesce(rs.total_reviews, 0)::BIGINT AS total_reviews,
       CASE WHEN coalesce(st.total_items_sold, 0) >= 100 THEN 'best_seller'
            WHEN st.total_items_sold >= 50 THEN 'popular' WHEN st.total_items_sold >= 10 THEN 'moderate'
            WHEN st.total_items_sold > 0 THEN 'low_volume' ELSE 'no_sales' END AS sales_tier,
       p.has_missing_category, p.has_missing_dimensions
FROM p LEFT JOIN st USING (product_id) LEFT JOIN rs USING (product_id)
"""

SELLER_DIMENSION_SQL = f"""
WITH st AS (
  SELECT seller_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold,
         sum(price) AS total_revenue, avg(price) AS avg_item_price, sum(freight_value) AS total_freight,
         count(DISTINCT product_id) AS unique_products_sold
  FROM order_items_raw GROUP BY seller_id
),
s AS ({CLEAN_SELLERS_SQL})
SELECT md5(s.seller_id) AS seller_key, s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       coalesce(st.total_orders, 0)::BIGINT AS total_orders, coalesce(st.total_items_sold, 0)::BIGINT AS total_items_sold,
       coalesce(st.total_revenue, 0)::DECIMAL(18,2) AS total_revenue, st.avg_item_price::DOUBLE AS avg_item_price,
       coalesce(st.total_freight, 0)::DECIMAL(18,2) AS total_freight,
       coalesce(st.unique_products_sold, 0)::BIGINT AS unique_products_sold,
       CASE WHEN coalesce(st.total_items_sold, 0) >= 100 THEN 'high_volume'
            WHEN st.total_items_sold >= 50 THEN 'medium_volume' WHEN st.total_items_sold >= 10 THEN 'low_volume'
            WHEN st.total_items_sold > 0 THEN 'occasional' ELSE 'no_sales' END AS seller_tier,
       s.has_missing_location
FROM s LEFT JOIN st USING (seller_id)
"""

# The order fact as a CTE named ``fact``, for reuse by report oracles.
FACT_CTE = f"""
{ORDERS_CTE},
it AS (
  SELECT order_id, count(DISTINCT product_id) AS total_products, count(DISTINCT seller_id) AS total_sellers,
         sum(price) AS total_price, sum(freight_value) AS total_freight,
         sum(price + freight_value) AS total_order_value
  FROM order_items_raw GROUP BY order_id
),
pay AS (
  SELECT order_id, count(DISTINCT t) AS payment_methods_count, max(payment_installments) AS max_installments,
         sum(payment_value) AS total_payment_value, string_agg(DISTINCT t, ', ' ORDER BY t) AS payment_types
  FROM (SELECT DISTINCT order_id, payment_sequential, lower({_TRIM.format(c='payment_type')}) AS t,
               payment_installments, payment_value FROM order_payments_raw)
  GROUP BY order_id
),
rv AS (
  SELECT order_id, avg(review_score)::DOUBLE AS review_score, max({_SENTIMENT}) AS review_sentiment,
         bool_or(coalesce(review_comment_message IS NOT NULL AND review_comment_message <> '', false)) AS has_review_comment
  FROM rev GROUP BY order_id
),
fact AS (
  SELECT md5(o.order_id) AS order_key, o.order_id, md5(o.customer_id) AS customer_key, o.customer_id,
         o.order_status, o.order_purchase_timestamp, CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
         o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, o.delivery_days, o.delivery_delay_days,
         o.order_delivered_customer_date IS NOT NULL AS is_delivered,
         coalesce(it.total_products, 0)::BIGINT AS total_products, coalesce(it.total_sellers, 0)::BIGINT AS total_sellers,
         coalesce(it.total_price, 0)::DECIMAL(18,2) AS total_price,
         coalesce(it.total_freight, 0)::DECIMAL(18,2) AS total_freight,
         coalesce(it.total_order_value, 0)::DECIMAL(18,2) AS total_order_value,
         coalesce(pay.payment_methods_count, 0)::BIGINT AS payment_methods_count,
         coalesce(pay.max_installments, 1)::BIGINT AS max_installments,
         coalesce(pay.total_payment_value, 0)::DECIMAL(18,2) AS total_payment_value,
         pay.payment_types, rv.review_score, rv.review_sentiment, rv.has_review_comment,
         (o.order_status = 'delivered' AND coalesce(o.delivery_delay_days <= 0, false)) AS is_on_time_delivery,
         (o.order_status = 'delivered' AND coalesce(o.delivery_delay_days > 0, false)) AS is_late_delivery,
         abs(coalesce(pay.total_payment_value, 0) - coalesce(it.total_order_value, 0)) > 0.01 AS has_payment_mismatch,
         coalesce(o.order_status = 'delivered' AND o.order_delivered_customer_date IS NULL, false) AS has_data_quality_issue
  FROM ord o LEFT JOIN it USING (order_id) LEFT JOIN pay USING (order_id) LEFT JOIN rv USING (order_id)
  WHERE o.customer_id IN (SELECT customer_id FROM customers_raw)
)
"""

ORDER_FACT_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"
