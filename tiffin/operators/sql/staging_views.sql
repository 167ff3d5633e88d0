-- The orders staging view equals the raw orders table.
SELECT * FROM food_orders
