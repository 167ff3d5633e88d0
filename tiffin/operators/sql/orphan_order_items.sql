-- Order lines whose order id matches no order row.
SELECT order_item_id, order_id, r_id, source_file FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM food_orders o WHERE o.order_id = i.order_id)
