-- Listing rating against mean review stars and mean latest-label sentiment, per reviewed restaurant.
WITH r AS (
    SELECT DISTINCT CAST(review_id AS VARCHAR) AS review_id, restaurant_id, rating FROM reviews
), e AS (
    SELECT review_id, sentiment_label, sentiment_score FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id
                                     ORDER BY enriched_at DESC, model DESC, sentiment_label DESC NULLS LAST) AS rn
        FROM review_enriched WHERE review_id IS NOT NULL
    ) WHERE rn = 1
), p AS (
    SELECT r.restaurant_id, count(*) AS reviews, sum(r.rating) AS st, count(r.rating) AS stn,
           count(e.review_id) AS labelled,
           sum(CAST(round(e.sentiment_score * 1000000) AS HUGEINT)) AS s, count(e.sentiment_score) AS sn,
           count(*) FILTER (WHERE e.sentiment_label = 'negative') AS neg
    FROM r LEFT JOIN e ON r.review_id = e.review_id
    GROUP BY r.restaurant_id
), l AS (
    SELECT DISTINCT CAST(round(CAST(trim(id) AS DECIMAL(38,10)), 0) AS BIGINT) AS restaurant_id,
           name AS restaurant_name,
           CASE WHEN city LIKE '%,' THEN trim(city) ELSE trim(regexp_extract(city, '[^,]+$')) END AS city,
           CAST(round(TRY_CAST(trim(rating) AS DECIMAL(3,1)) * 10) AS BIGINT) AS rating10
    FROM restaurants
    WHERE regexp_full_match(trim(id), '[0-9]+(\.[0-9]+)?')
), j AS (
    SELECT p.*, l.restaurant_name, l.city, l.rating10,
           CAST(st AS HUGEINT) * 10 - CAST(l.rating10 AS HUGEINT) * stn AS gn, 10 * CAST(stn AS HUGEINT) AS gd
    FROM p LEFT JOIN l ON p.restaurant_id = l.restaurant_id
)
SELECT restaurant_id, restaurant_name, city, CAST(rating10 AS DOUBLE) / 10 AS listing_rating,
       CAST(reviews AS BIGINT) AS reviews,
       CASE WHEN stn > 0 THEN CAST((CAST(st AS HUGEINT) * 200 + stn) // (2 * stn) AS DOUBLE) / 100 END AS avg_stars,
       CAST(labelled AS BIGINT) AS labelled_reviews,
       CASE WHEN sn > 0 THEN sign(s) * CAST((abs(s) * 2000 + sn * 1000000) // (2 * sn * 1000000) AS DOUBLE) / 1000
       END AS avg_sentiment,
       CASE WHEN labelled > 0 THEN CAST((CAST(neg AS HUGEINT) * 20000 + labelled) // (2 * labelled) AS DOUBLE) / 10000
       END AS negative_share,
       CASE WHEN stn > 0 AND rating10 IS NOT NULL
            THEN sign(gn) * CAST((abs(gn) * 200 + gd) // (2 * gd) AS DOUBLE) / 100 END AS rating_gap
FROM j
