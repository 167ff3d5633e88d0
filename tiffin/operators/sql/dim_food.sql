-- Food dimension.
SELECT f_id, item AS food_name, veg_or_non_veg FROM food
