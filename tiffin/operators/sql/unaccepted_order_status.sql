-- Statuses outside the accepted three, with row counts.
SELECT order_status, count(*) AS rows FROM food_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('Delivered', 'Cancelled', 'Refunded')
GROUP BY order_status
