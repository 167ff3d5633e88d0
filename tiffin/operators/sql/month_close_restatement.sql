WITH landed AS (
  SELECT *, try_strptime(regexp_extract(source_file, '^orders_(\d{8})\.csv$', 1), '%Y%m%d')::DATE AS landing_day
  FROM food_orders
), months AS (
  SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM food_orders
), ranked AS (
  SELECT m.month AS closing, o.*, row_number() OVER (
    PARTITION BY m.month, order_id
    ORDER BY order_timestamp DESC NULLS LAST, source_file DESC, order_status DESC NULLS LAST,
             sales_amount DESC NULLS LAST, order_date DESC NULLS LAST, user_id DESC NULLS LAST) AS place
  FROM months m JOIN landed o ON o.landing_day <= last_day(m.month)
), at_close AS (
  SELECT closing AS month, count(*) AS orders,
         coalesce(sum(sales_amount) FILTER (order_status = 'Delivered'), 0) AS gmv
  FROM ranked WHERE place = 1 AND date_trunc('month', order_date) = closing GROUP BY 1
), last_versions AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_timestamp DESC NULLS LAST, source_file DESC, order_status DESC NULLS LAST,
             sales_amount DESC NULLS LAST, order_date DESC NULLS LAST, user_id DESC NULLS LAST) AS place
  FROM food_orders
), final AS (
  SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
         coalesce(sum(sales_amount) FILTER (order_status = 'Delivered'), 0) AS gmv
  FROM last_versions WHERE place = 1 GROUP BY 1
)
SELECT month, coalesce(c.orders, 0) AS close_orders, coalesce(c.gmv, 0)::BIGINT AS close_gmv,
       coalesce(f.orders, 0) AS final_orders, coalesce(f.gmv, 0)::BIGINT AS final_gmv,
       100.0::DOUBLE * (coalesce(f.gmv, 0) - c.gmv) / nullif(c.gmv, 0) AS gmv_change_pct
FROM at_close c FULL JOIN final f USING (month)
ORDER BY month
