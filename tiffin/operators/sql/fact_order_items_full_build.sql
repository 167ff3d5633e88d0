-- Order-line fact: lines joined to every stored version of their order.
SELECT i.order_item_id, i.order_id, i.r_id AS restaurant_id, i.f_id, o.order_timestamp AS order_ts,
       o.order_date, o.restaurant_city AS city, i.price, i.quantity, i.line_amount
FROM order_items i JOIN food_orders o ON i.order_id = o.order_id
