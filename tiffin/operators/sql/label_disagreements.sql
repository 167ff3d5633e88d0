-- Reviews whose label rows disagree on the sentiment label.
SELECT review_id, count(*) AS label_rows, count(DISTINCT sentiment_label) AS distinct_labels,
       count(DISTINCT model) AS distinct_models
FROM review_enriched WHERE review_id IS NOT NULL
GROUP BY review_id HAVING count(DISTINCT sentiment_label) >= 2
