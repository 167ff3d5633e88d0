WITH days AS (
  SELECT order_id, min(order_date) AS order_date FROM food_orders GROUP BY order_id
), lines AS (
  SELECT DISTINCT order_item_id, order_id, r_id, f_id, order_date, price, quantity
  FROM order_items JOIN days USING (order_id)
), priced AS (
  SELECT l.*, m.price AS menu_price
  FROM lines l JOIN menu_prices m ON m.r_id = l.r_id AND m.f_id = l.f_id AND m.effective_from <= l.order_date
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY m.effective_from DESC, m.entry_id DESC) = 1
)
SELECT order_item_id, order_id, r_id, f_id, order_date, price, quantity, menu_price,
       (price - menu_price) * quantity AS overcharge
FROM priced WHERE price > menu_price
