-- Orders, delivered revenue and averages per restaurant, joined to every distinct matching listing.
WITH p AS (
    SELECT r_id AS restaurant_id,
           count(*) AS orders,
           coalesce(sum(sales_amount) FILTER (WHERE order_status = 'Delivered'), 0) AS revenue,
           sum(customer_rating) AS rs, count(customer_rating) AS rn,
           sum(delivery_time_min) AS ms, count(delivery_time_min) AS mn
    FROM food_orders GROUP BY r_id
), l AS (
    SELECT DISTINCT trim(id) AS lid, name AS restaurant_name, city, cuisine FROM restaurants
)
SELECT p.restaurant_id, l.restaurant_name, l.city, l.cuisine,
       CAST(orders AS BIGINT) AS orders, CAST(revenue AS BIGINT) AS revenue,
       CASE WHEN rn > 0 THEN CAST((CAST(rs AS HUGEINT) * 200 + rn) // (2 * rn) AS DOUBLE) / 100 END
           AS avg_customer_rating,
       CASE WHEN mn > 0 THEN CAST((CAST(ms AS HUGEINT) * 20 + mn) // (2 * mn) AS DOUBLE) / 10 END
           AS avg_delivery_min
FROM p LEFT JOIN l ON CAST(p.restaurant_id AS VARCHAR) = l.lid
