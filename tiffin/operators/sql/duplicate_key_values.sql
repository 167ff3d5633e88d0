-- Key values held by two or more rows of their table.
SELECT 'food_orders' AS table_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM food_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items', CAST(order_item_id AS VARCHAR), count(*)
FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'restaurants', id, count(*) FROM restaurants WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), count(*)
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'reviews', CAST(review_id AS VARCHAR), count(*)
FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
