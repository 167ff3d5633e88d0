-- Revenue feed cities by total GMV.
WITH feed AS (
    WITH f AS (
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
               trim(string_split(restaurant_city, ',')[-1]) AS city,
               order_status, sales_amount
        FROM food_orders
    ), a AS (
        SELECT month, city,
               count(*) AS orders,
               count(*) FILTER (WHERE order_status = 'Delivered') AS delivered_orders,
               count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled,
               coalesce(sum(sales_amount) FILTER (WHERE order_status = 'Delivered'), 0) AS gmv
        FROM f GROUP BY month, city
    ), top AS (
        SELECT city FROM a GROUP BY city ORDER BY sum(gmv) DESC, city ASC NULLS LAST LIMIT 15
    )
    SELECT month, city,
           CAST(orders AS BIGINT) AS orders,
           CAST(delivered_orders AS BIGINT) AS delivered_orders,
           CAST((CAST(cancelled AS HUGEINT) * 20000 + orders) // (2 * orders) AS DOUBLE) / 10000 AS cancel_rate,
           CAST(gmv AS BIGINT) AS gmv,
           CASE WHEN delivered_orders > 0
                THEN CAST((CAST(gmv AS HUGEINT) * 200 + delivered_orders) // (2 * delivered_orders) AS DOUBLE) / 100
           END AS aov
    FROM a
    WHERE city IN (SELECT city FROM top)
    ORDER BY month, city
)
SELECT city, CAST(sum(gmv) AS BIGINT) AS total_gmv,
       CAST(row_number() OVER (ORDER BY sum(gmv) DESC, city ASC NULLS LAST) AS INTEGER) AS position
FROM feed GROUP BY city ORDER BY position
