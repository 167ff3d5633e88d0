-- Order lines an in-order, file-by-file high-water-mark load of the line fact never takes.
WITH s AS (
    SELECT i.order_item_id, i.order_id, i.source_file AS f, o.order_timestamp AS ts
    FROM order_items i JOIN food_orders o ON i.order_id = o.order_id
), fm AS (
    SELECT f, max(ts) AS fmax FROM s GROUP BY f
), m AS (
    SELECT f, max(fmax) OVER (ORDER BY f ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
           row_number() OVER (ORDER BY f) = 1 AS first_file
    FROM fm
), r AS (
    SELECT s.*, m.mark,
           m.first_file OR coalesce(s.ts > coalesce(m.mark, TIMESTAMP '1900-01-01 00:00:00'), false) AS taken
    FROM s JOIN m USING (f) WHERE s.order_item_id IS NOT NULL
), g AS (
    SELECT order_item_id, bool_or(taken) AS taken, min(f) AS f, max(ts) AS order_ts FROM r GROUP BY order_item_id
)
SELECT g.order_item_id,
       (SELECT min(r.order_id) FROM r WHERE r.order_item_id = g.order_item_id AND r.f = g.f) AS order_id,
       g.f AS source_file, m.mark AS high_water_mark, g.order_ts
FROM g JOIN m USING (f)
WHERE NOT g.taken
