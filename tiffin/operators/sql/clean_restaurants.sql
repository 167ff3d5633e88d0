-- Parsed listing; rows whose trimmed id is not a number are dropped.
SELECT CAST(round(CAST(trim(id) AS DECIMAL(38,10)), 0) AS BIGINT) AS restaurant_id,
       name AS restaurant_name,
       CASE WHEN city LIKE '%,' THEN trim(city) ELSE trim(regexp_extract(city, '[^,]+$')) END AS city,
       TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating,
       TRY_CAST(nullif(regexp_extract(rating_count, '[0-9]+'), '') AS BIGINT) AS rating_count,
       TRY_CAST(nullif(regexp_extract(cost, '[0-9]+'), '') AS BIGINT) AS cost_for_two,
       cuisine, lic_no AS license_no
FROM restaurants
WHERE regexp_full_match(trim(id), '[0-9]+(\.[0-9]+)?')
