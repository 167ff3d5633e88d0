-- Order rows whose customer id is not in the customer table.
SELECT order_id, user_id, order_status FROM food_orders o
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = o.user_id)
