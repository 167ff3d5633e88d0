-- Stored label rows breaking the classifier's promised values.
SELECT 'not_null' AS check_name, 'review_id' AS column_name,
       count(*) FILTER (WHERE review_id IS NULL) AS failures FROM review_enriched
UNION ALL SELECT 'accepted_values', 'sentiment_label',
       count(*) FILTER (WHERE sentiment_label IS NOT NULL AND sentiment_label NOT IN ('positive', 'negative', 'neutral'))
FROM review_enriched
UNION ALL SELECT 'accepted_values', 'topic',
       count(*) FILTER (WHERE topic IS NOT NULL AND topic NOT IN ('food quality', 'delivery', 'pricing', 'service',
                                                                  'packaging', 'other'))
FROM review_enriched
UNION ALL SELECT 'range', 'sentiment_score',
       count(*) FILTER (WHERE sentiment_score < -1 OR sentiment_score > 1) FROM review_enriched
UNION ALL SELECT 'max_words', 'key_issue',
       count(*) FILTER (WHERE len(string_split_regex(trim(key_issue), ' +')) > 6) FROM review_enriched
UNION ALL SELECT 'relationship', 'review_id',
       count(*) FILTER (WHERE review_id IS NOT NULL
                          AND review_id NOT IN (SELECT CAST(review_id AS VARCHAR) FROM reviews))
FROM review_enriched
