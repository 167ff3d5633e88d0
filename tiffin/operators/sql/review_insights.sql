-- Label counts and exact means per listing city, topic and sentiment label.
WITH r AS (
    SELECT DISTINCT CAST(review_id AS VARCHAR) AS review_id, restaurant_id, rating FROM reviews
), l AS (
    SELECT DISTINCT trim(id) AS lid, city FROM restaurants
), j AS (
    SELECT l.city, e.topic, e.sentiment_label, e.sentiment_score, e.key_issue, r.rating
    FROM review_enriched e
    JOIN r ON e.review_id = r.review_id
    JOIN l ON CAST(r.restaurant_id AS VARCHAR) = l.lid
), a AS (
    SELECT city, topic, sentiment_label, count(*) AS reviews,
           sum(CAST(round(sentiment_score * 1000000) AS HUGEINT)) AS s, count(sentiment_score) AS sn,
           sum(rating) AS st, count(rating) AS stn, count(key_issue) AS flagged
    FROM j GROUP BY city, topic, sentiment_label
)
SELECT city, topic, sentiment_label, CAST(reviews AS BIGINT) AS reviews,
       CASE WHEN sn > 0 THEN sign(s) * CAST((abs(s) * 2000 + sn * 1000000) // (2 * sn * 1000000) AS DOUBLE) / 1000
       END AS avg_sentiment_score,
       CASE WHEN stn > 0 THEN CAST((CAST(st AS HUGEINT) * 200 + stn) // (2 * stn) AS DOUBLE) / 100 END
           AS avg_star_rating,
       CAST(flagged AS BIGINT) AS flagged_issues
FROM a
