-- Twelve staging assertions with failure counts.
WITH c AS (
    SELECT 'unique' AS check_name, 'food_orders' AS table_name, 'order_id' AS column_name,
           (SELECT count(*) FROM (SELECT order_id FROM food_orders WHERE order_id IS NOT NULL
                                  GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null', 'food_orders', 'order_id', (SELECT count(*) FROM food_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'unique', 'order_items', 'order_item_id',
           (SELECT count(*) FROM (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL
                                  GROUP BY order_item_id HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'order_items', 'order_item_id',
           (SELECT count(*) FROM order_items WHERE order_item_id IS NULL)
    UNION ALL SELECT 'unique', 'restaurants', 'id',
           (SELECT count(*) FROM (SELECT id FROM restaurants WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'restaurants', 'id', (SELECT count(*) FROM restaurants WHERE id IS NULL)
    UNION ALL SELECT 'unique', 'users', 'user_id',
           (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL
                                  GROUP BY user_id HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'users', 'user_id', (SELECT count(*) FROM users WHERE user_id IS NULL)
    UNION ALL SELECT 'unique', 'reviews', 'review_id',
           (SELECT count(*) FROM (SELECT review_id FROM reviews WHERE review_id IS NOT NULL
                                  GROUP BY review_id HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'reviews', 'review_id', (SELECT count(*) FROM reviews WHERE review_id IS NULL)
    UNION ALL SELECT 'not_null', 'food_orders', 'user_id', (SELECT count(*) FROM food_orders WHERE user_id IS NULL)
    UNION ALL SELECT 'not_null', 'food_orders', 'r_id', (SELECT count(*) FROM food_orders WHERE r_id IS NULL)
)
SELECT check_name, table_name, column_name, CAST(failures AS BIGINT) AS failures,
       failures > 0 AS should_warn, failures > 0 AS should_error
FROM c
