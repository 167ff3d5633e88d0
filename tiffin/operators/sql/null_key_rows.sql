-- NULL counts of the required key columns.
SELECT 'food_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows
FROM food_orders
UNION ALL SELECT 'food_orders', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM food_orders
UNION ALL SELECT 'food_orders', 'r_id', count(*) FILTER (WHERE r_id IS NULL) FROM food_orders
UNION ALL SELECT 'order_items', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM order_items
UNION ALL SELECT 'restaurants', 'id', count(*) FILTER (WHERE id IS NULL) FROM restaurants
UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL SELECT 'reviews', 'review_id', count(*) FILTER (WHERE review_id IS NULL) FROM reviews
