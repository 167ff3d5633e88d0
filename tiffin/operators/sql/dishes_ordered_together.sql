WITH held AS (
  SELECT DISTINCT order_id, f_id FROM order_items
  WHERE f_id IS NOT NULL AND order_id IN (SELECT order_id FROM food_orders)
), dishes AS (
  SELECT f_id, count(*) AS orders FROM held GROUP BY f_id
), pairs AS (
  SELECT a.f_id AS f_id_a, b.f_id AS f_id_b, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.f_id < b.f_id
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT f_id_a, f_id_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       p.orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM pairs p JOIN dishes a ON a.f_id = f_id_a JOIN dishes b ON b.f_id = f_id_b
