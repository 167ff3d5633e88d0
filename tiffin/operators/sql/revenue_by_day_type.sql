-- Monthly orders and delivered GMV on weekend and weekday days of the 2024-2026 calendar.
WITH cal AS (
    SELECT CAST(d AS DATE) AS date_day, CAST(date_trunc('month', d) AS DATE) AS month,
           dayofweek(d) IN (0, 6) AS is_weekend
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS t(d)
), days AS (
    SELECT month, is_weekend, count(*) AS days FROM cal GROUP BY month, is_weekend
)
SELECT c.month, c.is_weekend, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(o.sales_amount) FILTER (WHERE o.order_status = 'Delivered'), 0) AS BIGINT) AS gmv,
       CAST(max(d.days) AS BIGINT) AS days
FROM food_orders o JOIN cal c ON o.order_date = c.date_day
JOIN days d ON d.month = c.month AND d.is_weekend = c.is_weekend
GROUP BY c.month, c.is_weekend ORDER BY c.month, c.is_weekend
