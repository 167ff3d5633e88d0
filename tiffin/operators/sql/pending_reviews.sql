-- The five unlabelled reviews with the smallest ids.
WITH r AS (SELECT DISTINCT review_id, comment FROM reviews)
SELECT CAST(review_id AS VARCHAR) AS review_id, comment FROM r
WHERE CAST(review_id AS VARCHAR) NOT IN (SELECT review_id FROM review_enriched WHERE review_id IS NOT NULL)
ORDER BY r.review_id LIMIT 5
