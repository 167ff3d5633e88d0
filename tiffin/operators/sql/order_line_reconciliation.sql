-- Orders whose latest version disagrees with its distinct lines, or whose amounts do not add up.
WITH o AS (
    SELECT * FROM (
        SELECT order_id, items_count, sales_qty, subtotal, discount, delivery_fee, gst, sales_amount,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY order_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                                           items_count DESC NULLS LAST, sales_qty DESC NULLS LAST,
                                           subtotal DESC NULLS LAST, discount DESC NULLS LAST,
                                           delivery_fee DESC NULLS LAST, gst DESC NULLS LAST,
                                           sales_amount DESC NULLS LAST) AS rn
        FROM food_orders WHERE order_id IS NOT NULL
    ) WHERE rn = 1
), l AS (
    SELECT order_id, count(*) AS n, sum(quantity) AS u, sum(line_amount) AS a
    FROM (SELECT DISTINCT order_item_id, order_id, quantity, line_amount FROM order_items WHERE order_id IS NOT NULL)
    GROUP BY order_id
), c AS (
    SELECT o.order_id, o.items_count, CAST(coalesce(l.n, 0) AS BIGINT) AS line_count, o.sales_qty,
           CAST(CASE WHEN l.n IS NULL THEN 0 ELSE l.u END AS BIGINT) AS line_units, o.subtotal,
           CAST(CASE WHEN l.n IS NULL THEN 0 ELSE l.a END AS BIGINT) AS line_amount,
           (o.subtotal - o.discount + o.delivery_fee + o.gst) = o.sales_amount AS amounts_add_up
    FROM o LEFT JOIN l ON o.order_id = l.order_id
)
SELECT * FROM c
WHERE items_count IS DISTINCT FROM line_count OR sales_qty IS DISTINCT FROM line_units
   OR subtotal IS DISTINCT FROM line_amount OR NOT coalesce(amounts_add_up, false)
