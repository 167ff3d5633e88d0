-- Share of customers ordering again within 30 days, per month and city; each order id at its first version.
WITH v AS (
    SELECT user_id, order_date, trim(string_split(restaurant_city, ',')[-1]) AS city,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY order_timestamp NULLS FIRST, source_file NULLS FIRST, order_date NULLS FIRST,
                                       user_id NULLS FIRST, restaurant_city NULLS FIRST) AS rn
    FROM food_orders WHERE order_id IS NOT NULL
), d AS (
    SELECT DISTINCT user_id, order_date, city FROM v WHERE rn = 1 AND user_id IS NOT NULL
), f AS (
    SELECT d.user_id, CAST(date_trunc('month', d.order_date) AS DATE) AS month, d.city,
           EXISTS (SELECT 1 FROM d AS n WHERE n.user_id = d.user_id AND n.order_date > d.order_date
                   AND n.order_date - d.order_date <= 30) AS rep
    FROM d
), c AS (
    SELECT month, city, user_id, bool_or(rep) AS rep FROM f GROUP BY month, city, user_id
), a AS (
    SELECT month, city, count(*) AS n, count(*) FILTER (WHERE rep) AS r FROM c GROUP BY month, city
)
SELECT month, city, CAST(n AS BIGINT) AS customers, CAST(r AS BIGINT) AS repeat_customers,
       CAST((CAST(r AS HUGEINT) * 20000 + n) // (2 * n) AS DOUBLE) / 10000 AS repeat_rate
FROM a
