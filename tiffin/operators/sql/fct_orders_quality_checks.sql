-- Four order-fact assertions with failure counts.
WITH c AS (
    SELECT 'unique' AS check_name, 'fct_orders' AS table_name, 'order_id' AS column_name,
           (SELECT count(*) FROM (SELECT order_id FROM food_orders WHERE order_id IS NOT NULL
                                  GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null', 'fct_orders', 'order_id', (SELECT count(*) FROM food_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'relationship', 'fct_orders', 'customer_id',
           (SELECT count(*) FROM food_orders o WHERE o.user_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = o.user_id))
    UNION ALL SELECT 'accepted_values', 'fct_orders', 'order_status',
           (SELECT count(DISTINCT order_status) FROM food_orders
             WHERE order_status IS NOT NULL AND order_status NOT IN ('Delivered', 'Cancelled', 'Refunded'))
)
SELECT check_name, table_name, column_name, CAST(failures AS BIGINT) AS failures,
       failures > 0 AS should_warn, failures > 0 AS should_error
FROM c
