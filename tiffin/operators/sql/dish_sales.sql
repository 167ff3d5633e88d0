-- Lines, units and line revenue per dish among lines whose order arrived.
WITH l AS (
    SELECT DISTINCT order_item_id, order_id, f_id, quantity, line_amount FROM order_items
    WHERE order_id IN (SELECT order_id FROM food_orders)
), d AS (
    SELECT f_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(coalesce(sum(line_amount), 0) AS BIGINT) AS revenue
    FROM l GROUP BY f_id
)
SELECT d.f_id, f.item AS food_name, f.veg_or_non_veg, d.lines, d.units, d.revenue
FROM d LEFT JOIN food f ON d.f_id = f.f_id
