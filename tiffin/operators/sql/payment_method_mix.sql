-- Monthly orders, delivered orders, cancel rate, GMV and share of the month's orders per payment method.
WITH a AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, payment_method,
           count(*) AS orders,
           count(*) FILTER (WHERE order_status = 'Delivered') AS delivered_orders,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled,
           coalesce(sum(sales_amount) FILTER (WHERE order_status = 'Delivered'), 0) AS gmv
    FROM food_orders GROUP BY 1, 2
), m AS (
    SELECT *, sum(orders) OVER (PARTITION BY month) AS month_orders FROM a
)
SELECT month, payment_method, CAST(orders AS BIGINT) AS orders, CAST(delivered_orders AS BIGINT) AS delivered_orders,
       CAST((CAST(cancelled AS HUGEINT) * 20000 + orders) // (2 * orders) AS DOUBLE) / 10000 AS cancel_rate,
       CAST(gmv AS BIGINT) AS gmv,
       CAST((CAST(orders AS HUGEINT) * 20000 + month_orders) // (2 * month_orders) AS DOUBLE) / 10000 AS order_share
FROM m
