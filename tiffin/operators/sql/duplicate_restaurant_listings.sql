-- Restaurant ids connected by equal or nearly equal names at the same place, comparing all listings of a place.
WITH RECURSIVE listed AS (
  SELECT DISTINCT CAST(round(CAST(trim(id) AS DECIMAL(38,10)), 0) AS BIGINT) AS id,
         lower(regexp_replace(name, '\s', '', 'g')) AS name, lower(regexp_replace(city, '\s', '', 'g')) AS place
  FROM restaurants
  WHERE regexp_full_match(trim(id), '[0-9]+(\.[0-9]+)?')
), links AS (
  SELECT DISTINCT a.id AS a, b.id AS b
  FROM listed a JOIN listed b ON a.place = b.place AND a.id <> b.id
  WHERE a.name <> '' AND b.name <> '' AND regexp_full_match(a.place, '.+,[^,]+')
    AND damerau_levenshtein(a.name, b.name) <= 1
), reached AS (
  SELECT a, b FROM links UNION SELECT a, a FROM links
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS restaurant_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
