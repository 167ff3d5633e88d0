-- Orders per cleaned city, ISO day of week and hour of the order time, with the cell's share of the city.
WITH c AS (
    SELECT trim(string_split(restaurant_city, ',')[-1]) AS city,
           CAST(isodow(order_timestamp) AS INTEGER) AS day_of_week,
           CAST(hour(order_timestamp) AS INTEGER) AS order_hour,
           count(*) AS orders, count(*) FILTER (WHERE order_status = 'Delivered') AS delivered
    FROM food_orders GROUP BY 1, 2, 3
), t AS (
    SELECT *, sum(orders) OVER (PARTITION BY city) AS total FROM c
)
SELECT city, day_of_week, order_hour, CAST(orders AS BIGINT) AS orders, CAST(delivered AS BIGINT) AS delivered_orders,
       CAST((CAST(orders AS HUGEINT) * 20000 + total) // (2 * total) AS DOUBLE) / 10000 AS city_share
FROM t
