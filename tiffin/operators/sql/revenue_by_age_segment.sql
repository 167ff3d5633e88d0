-- Orders, delivered GMV and customers per customer age segment.
WITH u AS (
    SELECT DISTINCT user_id,
           CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 25 THEN 'Gen Z' WHEN age < 40 THEN 'Millennial'
                WHEN age < 55 THEN 'Gen X' ELSE 'Boomer' END AS age_segment
    FROM users
)
SELECT u.age_segment, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(o.sales_amount) FILTER (WHERE o.order_status = 'Delivered'), 0) AS BIGINT) AS gmv,
       CAST(count(DISTINCT o.user_id) AS BIGINT) AS customers
FROM food_orders o LEFT JOIN u ON o.user_id = u.user_id
GROUP BY u.age_segment
