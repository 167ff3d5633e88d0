-- Delivered GMV per customer in the 90 days from their first order (latest version of each order), by first month.
WITH v AS (
    SELECT user_id, order_date, order_status, sales_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY order_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                                              order_status DESC NULLS LAST, sales_amount DESC NULLS LAST,
                                              user_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
        FROM food_orders WHERE order_id IS NOT NULL
    ) WHERE rn = 1
), d AS (
    SELECT user_id, order_date, sum(sales_amount) FILTER (WHERE order_status = 'Delivered') AS g
    FROM v WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
), f AS (
    SELECT *, min(order_date) OVER (PARTITION BY user_id) AS first_day FROM d
), c AS (
    SELECT user_id, first_day, coalesce(sum(g), 0) AS g FROM f WHERE order_date - first_day < 90 GROUP BY 1, 2
), a AS (
    SELECT CAST(date_trunc('month', first_day) AS DATE) AS m, count(*) AS n, sum(g) AS g FROM c GROUP BY 1
)
SELECT m AS first_order_month, CAST(n AS BIGINT) AS customers, CAST(g AS BIGINT) AS gmv,
       sign(g) * CAST((abs(CAST(g AS HUGEINT)) * 200 + n) // (2 * n) AS DOUBLE) / 100 AS avg_gmv
FROM a
