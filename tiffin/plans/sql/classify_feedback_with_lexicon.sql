,
winners AS (
    SELECT phrase, phrase_id, category, sentiment FROM (
        SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY updated_at DESC, phrase_id DESC) AS rnk
        FROM feedback_lexicon WHERE active
    ) WHERE rnk = 1
)
SELECT s.order_id, s.feedback, w.phrase_id,
       coalesce(w.category, 'Unclassified') AS category, coalesce(w.sentiment, 'Unclassified') AS feedback_sentiment
FROM stg s LEFT JOIN winners w ON s.feedback = w.phrase
