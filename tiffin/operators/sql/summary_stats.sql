-- Raw row counts of four tables in one row.
SELECT (SELECT count(*) FROM reviews) AS total_reviews,
       (SELECT count(*) FROM restaurants) AS total_restaurants,
       (SELECT count(*) FROM food_orders) AS total_orders,
       (SELECT count(*) FROM users) AS total_users
