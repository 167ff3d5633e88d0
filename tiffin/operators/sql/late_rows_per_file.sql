-- Rows per landing file at or behind the latest timestamp of all earlier files.
WITH f AS (
    SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE order_timestamp IS NULL) AS null_timestamp,
           max(order_timestamp) AS fmax
    FROM food_orders GROUP BY source_file
), m AS (
    SELECT source_file, rows, null_timestamp,
           max(fmax) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM f
)
SELECT m.source_file, CAST(m.rows AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM food_orders o
              WHERE o.source_file = m.source_file AND m.mark IS NOT NULL
                AND (o.order_timestamp IS NULL OR o.order_timestamp <= m.mark)) AS BIGINT) AS behind_mark,
       CAST(m.null_timestamp AS BIGINT) AS null_timestamp
FROM m ORDER BY m.source_file
