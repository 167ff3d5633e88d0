-- Per restaurant, delivered orders slower than the exact p90 (1 place) of their city and hour.
WITH d AS (
    SELECT r_id AS restaurant_id, trim(string_split(restaurant_city, ',')[-1]) AS city,
           CAST(hour(order_timestamp) AS INTEGER) AS order_hour, delivery_time_min
    FROM food_orders WHERE order_status = 'Delivered'
), t AS (
    SELECT city, order_hour, round(quantile_cont(delivery_time_min, 0.9), 1) AS p90
    FROM d GROUP BY city, order_hour
), p AS (
    SELECT d.restaurant_id, count(*) AS n, count(*) FILTER (WHERE d.delivery_time_min > t.p90) AS b
    FROM d LEFT JOIN t ON d.city IS NOT DISTINCT FROM t.city AND d.order_hour IS NOT DISTINCT FROM t.order_hour
    GROUP BY d.restaurant_id
)
SELECT restaurant_id, CAST(n AS BIGINT) AS delivered_orders, CAST(b AS BIGINT) AS breaches,
       CAST((CAST(b AS HUGEINT) * 20000 + n) // (2 * n) AS DOUBLE) / 10000 AS breach_rate
FROM p
