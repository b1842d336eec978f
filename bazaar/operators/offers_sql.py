"""DuckDB SQL for the results about products bought together and about sellers."""

BASKETS = """
WITH held AS (
    SELECT DISTINCT i.order_id, i.product_id FROM order_items_raw i
    WHERE i.order_id IN (SELECT order_id FROM orders_raw WHERE order_status <> 'canceled')
), each_product AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1)
"""

BOUGHT_TOGETHER_SQL = BASKETS + """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*) / any_value(t.n) AS support,
       count(*) / any_value(x.orders) AS confidence_a_to_b,
       count(*) / any_value(y.orders) AS confidence_b_to_a,
       count(*) * any_value(t.n) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN each_product x ON x.product_id = a.product_id JOIN each_product y ON y.product_id = b.product_id
CROSS JOIN (SELECT count(DISTINCT order_id) AS n FROM held) t
GROUP BY 1, 2
"""

CROSS_SELL_SQL = BASKETS + """
, bought AS (
    SELECT DISTINCT c.customer_unique_id, h.product_id
    FROM held h JOIN (SELECT DISTINCT order_id, customer_id FROM orders_raw) o USING (order_id) JOIN customers_raw c USING (customer_id)
), scored AS (
    SELECT p.customer_unique_id, b.product_id, count(*) AS score
    FROM bought p JOIN held a ON a.product_id = p.product_id
    JOIN held b ON b.order_id = a.order_id AND b.product_id <> a.product_id
    WHERE (p.customer_unique_id, b.product_id) NOT IN (SELECT (customer_unique_id, product_id) FROM bought)
    GROUP BY 1, 2
), ranked AS (
    SELECT customer_unique_id,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, orders DESC, product_id) AS recommendation_rank,
           product_id, score
    FROM scored JOIN each_product USING (product_id)
)
SELECT * FROM ranked WHERE recommendation_rank <= 5
"""

SELLER_SCORECARD_SQL = """
WITH orders AS (
    SELECT DISTINCT o.* FROM orders_raw o WHERE customer_id IN (SELECT customer_id FROM customers_raw)
), reviews AS (
    SELECT order_id, avg(review_score) AS review_score FROM (SELECT DISTINCT * FROM order_reviews_raw) GROUP BY 1
), of_order AS (
    SELECT i.seller_id, order_id, any_value(o.order_status) AS status,
           date_trunc('month', any_value(o.order_purchase_timestamp))::DATE AS month_date,
           count(*) AS items, sum(i.price) AS price,
           count(*) FILTER (i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL) AS sent,
           count(*) FILTER (o.order_delivered_carrier_date > i.shipping_limit_date) AS sent_late,
           any_value(date_sub('day', o.order_estimated_delivery_date, o.order_delivered_customer_date)) AS delay
    FROM order_items_raw i JOIN orders o USING (order_id) GROUP BY 1, 2
)
SELECT seller_id, month_date, count(*) AS total_orders, sum(items) AS total_items_sold,
       coalesce(sum(price) FILTER (status <> 'canceled'), 0) AS total_revenue,
       100 * sum(sent_late) / nullif(sum(sent), 0) AS late_dispatch_pct,
       100 * count(*) FILTER (status = 'delivered' AND delay > 0) / nullif(count(*) FILTER (status = 'delivered' AND delay IS NOT NULL), 0)
           AS late_delivery_pct,
       100 * count(*) FILTER (status = 'canceled') / count(*) AS cancellation_rate_pct,
       avg(review_score) AS avg_review_score
FROM of_order LEFT JOIN reviews USING (order_id) GROUP BY 1, 2
"""

# Words of bad and good reviews per product category, ranked by the difference of their shares.
COMPLAINT_WORDS_SQL = r"""
WITH judged AS (
  SELECT DISTINCT ON (review_id, order_id) review_id, order_id, review_score <= 2 AS bad,
    list_distinct(regexp_extract_all(
      strip_accents(lower(concat_ws(chr(10), review_comment_title, review_comment_message))), '[\p{L}\p{Nd}]+')) AS words
  FROM order_reviews_raw WHERE review_score IN (1, 2, 4, 5)
), bought AS (
  SELECT DISTINCT order_id, coalesce(product_category_name, 'uncategorized') AS product_category
  FROM order_items_raw JOIN products_raw USING (product_id)
), reviews AS (
  SELECT * FROM judged JOIN bought USING (order_id) WHERE len(words) > 0
), totals AS (
  SELECT product_category, count(*) FILTER (bad) AS b, count(*) FILTER (NOT bad) AS g FROM reviews GROUP BY 1
), counts AS (
  SELECT product_category, word, count(*) FILTER (bad) AS bad_reviews, count(*) FILTER (NOT bad) AS good_reviews
  FROM (SELECT product_category, bad, unnest(words) AS word FROM reviews) GROUP BY 1, 2
)
SELECT product_category, word, bad_reviews, good_reviews,
  coalesce(bad_reviews / nullif(b, 0), 0)::DOUBLE AS bad_share,
  coalesce(good_reviews / nullif(g, 0), 0)::DOUBLE AS good_share,
  row_number() OVER (PARTITION BY product_category ORDER BY
    bad_reviews * greatest(g, 1) - good_reviews * greatest(b, 1) DESC, bad_reviews DESC, word)::INT AS complaint_rank
FROM counts JOIN totals USING (product_category)
"""
