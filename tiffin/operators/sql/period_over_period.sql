-- Latest month against the previous month present, per KPI.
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
),
k AS (
    SELECT month, CAST(sum(orders) AS DOUBLE) AS orders, CAST(sum(gmv) AS DOUBLE) AS gmv,
           CASE WHEN sum(delivered_orders) > 0 THEN sum(gmv) / sum(delivered_orders) ELSE 0.0 END AS aov,
           CASE WHEN sum(orders) > 0 THEN 100 * sum(cancel_rate * orders) / sum(orders) ELSE 0.0 END AS cancel_rate
    FROM feed GROUP BY month
), last2 AS (
    SELECT *, row_number() OVER (ORDER BY month DESC) AS rn FROM k
), v AS (
    SELECT 'orders' AS kpi, 1 AS ord, true AS rise_good, l.orders AS latest, p.orders AS previous
    FROM last2 l LEFT JOIN last2 p ON p.rn = 2 WHERE l.rn = 1
    UNION ALL SELECT 'gmv', 2, true, l.gmv, p.gmv FROM last2 l LEFT JOIN last2 p ON p.rn = 2 WHERE l.rn = 1
    UNION ALL SELECT 'aov', 3, true, l.aov, p.aov FROM last2 l LEFT JOIN last2 p ON p.rn = 2 WHERE l.rn = 1
    UNION ALL SELECT 'cancel_rate', 4, false, l.cancel_rate, p.cancel_rate
    FROM last2 l LEFT JOIN last2 p ON p.rn = 2 WHERE l.rn = 1
), c AS (
    SELECT *, 100 * (latest - previous) / abs(previous) AS ch FROM v
)
SELECT kpi, latest, previous,
       CASE WHEN previous <> 0 THEN round(ch, 1) END AS change_pct,
       CASE WHEN previous IS NULL THEN NULL
            WHEN previous = 0 THEN 'flat'
            WHEN abs(ch) < 0.5 THEN 'flat'
            WHEN (rise_good AND ch > 0) OR (NOT rise_good AND ch < 0) THEN 'up'
            ELSE 'down' END AS trend
FROM c ORDER BY ord
