-- Restaurant dimension: listing columns renamed, text unchanged.
SELECT id AS restaurant_id, name AS restaurant_name, city, cuisine, rating, rating_count, cost AS cost_for_two
FROM restaurants
