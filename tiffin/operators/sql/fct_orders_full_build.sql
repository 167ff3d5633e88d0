-- Order fact: every raw order row renamed, with the delivered flag.
SELECT order_id, order_timestamp, order_date, user_id AS customer_id, r_id AS restaurant_id,
       restaurant_city AS city, cuisine, payment_method, order_status,
       coalesce(order_status = 'Delivered', false) AS is_delivered,
       items_count, sales_qty, subtotal, discount, delivery_fee, gst, sales_amount, customer_rating,
       delivery_time_min
FROM food_orders
