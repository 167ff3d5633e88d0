-- The five restaurants with the highest delivered revenue in each cleaned order city.
WITH p AS (
    SELECT trim(string_split(restaurant_city, ',')[-1]) AS city, r_id AS restaurant_id, count(*) AS orders,
           coalesce(sum(sales_amount) FILTER (WHERE order_status = 'Delivered'), 0) AS revenue
    FROM food_orders GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, restaurant_id ASC NULLS LAST) AS rnk
    FROM p
), n AS (
    SELECT trim(id) AS lid, min(name) AS restaurant_name FROM restaurants GROUP BY 1
)
SELECT r.city, CAST(r.rnk AS INTEGER) AS rank, r.restaurant_id, n.restaurant_name, CAST(r.orders AS BIGINT) AS orders,
       CAST(r.revenue AS BIGINT) AS revenue
FROM r LEFT JOIN n ON CAST(r.restaurant_id AS VARCHAR) = n.lid
WHERE r.rnk <= 5
