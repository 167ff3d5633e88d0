WITH versions AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_timestamp DESC NULLS LAST, source_file DESC, order_status DESC NULLS LAST,
             sales_amount DESC NULLS LAST, order_date DESC NULLS LAST, user_id DESC NULLS LAST) = 1
), customers AS (
  SELECT user_id, max(order_date) AS last_order, count(*) AS orders, coalesce(sum(sales_amount), 0)::BIGINT AS gmv
  FROM versions WHERE order_status = 'Delivered' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY gmv) - 1) // count(*) OVER ())::INT AS monetary_score
FROM customers
