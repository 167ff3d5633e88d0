-- Delivery-weighted mean of hourly medians per city of the SLA feed.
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
a AS (
    SELECT city, sum(CAST(round(coalesce(p50, 0) * 10) AS HUGEINT) * delivered_orders) AS w10,
           sum(delivered_orders) AS n
    FROM sla GROUP BY city
)
SELECT city,
       CASE WHEN n > 0 THEN CAST((w10 * 2 + n) // (2 * n) AS DOUBLE) / 10 END AS avg_p50_min,
       CAST(row_number() OVER (ORDER BY w10 / n ASC, city ASC NULLS LAST) AS INTEGER) AS position
FROM a ORDER BY position
