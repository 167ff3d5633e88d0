-- Menu price against the average paid line price per restaurant and dish.
WITH l AS (
    SELECT DISTINCT order_item_id, r_id, f_id, price FROM order_items
), p AS (
    SELECT r_id, f_id, count(*) AS lines, sum(price) AS ps, count(price) AS pn FROM l GROUP BY r_id, f_id
), m AS (
    SELECT r_id, f_id, sum(CAST(price AS DECIMAL(20,4))) AS ms, count(price) AS mn, count(*) AS menu_entries
    FROM menu GROUP BY r_id, f_id
), j AS (
    SELECT m.r_id, m.f_id, m.menu_entries,
           CASE WHEN mn > 0 THEN ms / mn END AS mp,
           coalesce(p.lines, 0) AS lines,
           CASE WHEN pn > 0 THEN CAST(ps AS DECIMAL(20,4)) / pn END AS pp
    FROM m LEFT JOIN p ON m.r_id = p.r_id AND m.f_id = p.f_id
)
SELECT r_id, f_id, CAST(menu_entries AS BIGINT) AS menu_entries, CAST(round(mp, 2) AS DOUBLE) AS menu_price,
       CAST(lines AS BIGINT) AS lines, CAST(round(pp, 2) AS DOUBLE) AS paid_price,
       CAST(round(CASE WHEN mp <> 0 THEN 100 * (pp - mp) / mp END, 1) AS DOUBLE) AS price_gap_pct
FROM j
