-- Monthly first-order cohorts and how many of each cohort order in every later month.
WITH v AS (
    SELECT user_id, order_date,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY order_timestamp NULLS FIRST, source_file NULLS FIRST, order_date NULLS FIRST,
                                       user_id NULLS FIRST, restaurant_city NULLS FIRST) AS rn
    FROM food_orders WHERE order_id IS NOT NULL
), a AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM v WHERE rn = 1 AND user_id IS NOT NULL
), c AS (
    SELECT month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM a
), g AS (
    SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS n
    FROM c GROUP BY cohort_month, months_since
), s AS (
    SELECT cohort_month, n AS size FROM g WHERE months_since = 0
)
SELECT g.cohort_month, g.months_since, CAST(s.size AS BIGINT) AS cohort_size, CAST(g.n AS BIGINT) AS active_customers,
       CAST((CAST(g.n AS HUGEINT) * 20000 + s.size) // (2 * s.size) AS DOUBLE) / 10000 AS retention
FROM g JOIN s USING (cohort_month)
