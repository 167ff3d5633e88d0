WITH held AS (
  SELECT * FROM menu_prices
  QUALIFY row_number() OVER (PARTITION BY r_id, f_id, effective_from ORDER BY entry_id DESC) = 1
), changes AS (
  SELECT *, CASE WHEN row_number() OVER dish > 1 AND price IS NOT DISTINCT FROM lag(price) OVER dish
                 THEN 0 ELSE 1 END AS starts
  FROM held WINDOW dish AS (PARTITION BY r_id, f_id ORDER BY effective_from)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY r_id, f_id ORDER BY effective_from) AS period FROM changes
), periods AS (
  SELECT r_id, f_id, period, any_value(price) AS price, min(effective_from) AS valid_from, count(*) AS entries
  FROM numbered GROUP BY ALL
)
SELECT r_id, f_id, price, valid_from, lead(valid_from) OVER dish AS valid_to,
       lag(price) OVER dish AS previous_price, entries
FROM periods WINDOW dish AS (PARTITION BY r_id, f_id ORDER BY period)
