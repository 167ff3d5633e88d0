-- What is owed at each week's end, per order, less what was owed a week earlier.
WITH landed AS (
  SELECT *, date_trunc('week', try_strptime(regexp_extract(source_file, '^orders_(\d{8})\.csv$', 1), '%Y%m%d'))::DATE AS week
  FROM food_orders
), weeks AS (
  SELECT order_id, week, min(week) OVER (PARTITION BY order_id) AS first_week
  FROM (SELECT DISTINCT order_id, week FROM landed WHERE week IS NOT NULL AND order_id IS NOT NULL)
), ranked AS (
  SELECT w.week AS ending, w.first_week, l.order_id, l.r_id,
         CASE WHEN order_status = 'Delivered' THEN coalesce(sales_amount, 0) ELSE 0 END AS owed,
         row_number() OVER (
           PARTITION BY w.week, w.order_id
           ORDER BY order_timestamp DESC NULLS LAST, source_file DESC, order_status DESC NULLS LAST,
                    sales_amount DESC NULLS LAST, order_date DESC NULLS LAST, user_id DESC NULLS LAST,
                    r_id DESC NULLS LAST) AS place
  FROM weeks w JOIN landed l ON l.order_id = w.order_id AND l.week <= w.week
), standing AS (
  SELECT *, lead(ending) OVER (PARTITION BY order_id ORDER BY ending) AS next_ending FROM ranked WHERE place = 1
), moves AS (
  SELECT order_id, first_week, ending AS week, r_id, owed AS amount FROM standing
  UNION ALL
  SELECT order_id, first_week, next_ending, r_id, -owed FROM standing WHERE next_ending IS NOT NULL
), changes AS (
  SELECT order_id, week, r_id, week = first_week AS is_new, sum(amount) AS amount
  FROM moves WHERE r_id IS NOT NULL GROUP BY ALL HAVING sum(amount) <> 0
)
SELECT r_id, week, coalesce(sum(amount) FILTER (is_new), 0)::BIGINT AS new_amount,
       coalesce(sum(amount) FILTER (NOT is_new), 0)::BIGINT AS correction_amount, sum(amount)::BIGINT AS payout
FROM changes GROUP BY r_id, week
