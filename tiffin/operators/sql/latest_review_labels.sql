-- Most recent label row per review id text.
SELECT review_id, sentiment_label, sentiment_score, topic, key_issue, model, enriched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
                                 ORDER BY enriched_at DESC, model DESC, sentiment_label DESC NULLS LAST) AS rn
    FROM review_enriched WHERE review_id IS NOT NULL
) WHERE rn = 1
