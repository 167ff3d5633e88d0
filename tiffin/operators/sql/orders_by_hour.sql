-- Delivered orders of every SLA city in 24 hourly bins.
WITH sla AS (
    WITH d AS (
        SELECT trim(string_split(restaurant_city, ',')[-1]) AS city,
               CAST(hour(order_timestamp) AS INTEGER) AS order_hour,
               delivery_time_min
        FROM food_orders
        WHERE order_status = 'Delivered'
    ), a AS (
        SELECT city, order_hour,
               count(*) AS delivered_orders,
               round(quantile_cont(delivery_time_min, 0.5), 1) AS p50,
               round(quantile_cont(delivery_time_min, 0.9), 1) AS p90
        FROM d GROUP BY city, order_hour
    ), top AS (
        SELECT city FROM a GROUP BY city ORDER BY sum(delivered_orders) DESC, city ASC NULLS LAST LIMIT 15
    )
    SELECT city, order_hour, CAST(delivered_orders AS BIGINT) AS delivered_orders,
           CAST(p50 AS DOUBLE) AS p50, CAST(p90 AS DOUBLE) AS p90
    FROM a
    WHERE city IN (SELECT city FROM top)
    ORDER BY city, order_hour
),
h AS (SELECT CAST(range AS INTEGER) AS order_hour FROM range(24)),
b AS (SELECT coalesce(order_hour, 0) AS order_hour, sum(delivered_orders) AS n FROM sla GROUP BY 1)
SELECT h.order_hour, CAST(coalesce(b.n, 0) AS BIGINT) AS delivered_orders
FROM h LEFT JOIN b ON h.order_hour = b.order_hour ORDER BY h.order_hour
