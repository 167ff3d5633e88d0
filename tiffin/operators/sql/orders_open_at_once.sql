WITH cities AS (
  SELECT *, CASE WHEN contains(restaurant_city, ',') THEN trim(regexp_extract(restaurant_city, '[^,]*$'))
                 ELSE trim(restaurant_city) END AS city
  FROM food_orders WHERE order_id IS NOT NULL
), times AS (
  SELECT order_id, min(order_timestamp) AS placed, max(delivery_time_min) AS minutes FROM cities GROUP BY 1
), spans AS (
  SELECT order_id, placed, placed + to_minutes(minutes) AS done,
         (SELECT min(city) FROM cities c WHERE c.order_id = t.order_id AND c.order_timestamp = t.placed) AS city
  FROM times t WHERE placed IS NOT NULL AND minutes BETWEEN 1 AND 1440
), hours AS (
  SELECT DISTINCT city, unnest(generate_series(date_trunc('hour', placed),
                                               date_trunc('hour', done - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
  FROM spans
), moments AS (
  SELECT city, hour, hour AS moment FROM hours
  UNION SELECT city, date_trunc('hour', placed), placed FROM spans
), counted AS (
  SELECT m.city, m.hour, m.moment, count(*) AS open
  FROM moments m JOIN spans s ON s.city IS NOT DISTINCT FROM m.city AND s.placed <= m.moment AND m.moment < s.done
  GROUP BY ALL
)
SELECT city, hour, open AS peak_orders, moment AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY city, hour ORDER BY open DESC, moment) = 1
