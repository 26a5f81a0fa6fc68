SELECT category,
       count(*) FILTER (WHERE feedback_sentiment = 'Negative')::BIGINT AS negative_count,
       count(*) FILTER (WHERE feedback_sentiment = 'Positive')::BIGINT AS positive_count,
       count(*) FILTER (WHERE feedback_sentiment = 'Unclassified')::BIGINT AS unclassified_count
FROM detail GROUP BY category
