SELECT category, feedback_sentiment, rnk::INTEGER AS rank, feedback, order_count FROM (
    SELECT *, row_number() OVER (PARTITION BY category, feedback_sentiment ORDER BY order_count DESC, feedback ASC) AS rnk
    FROM (SELECT category, feedback_sentiment, feedback, count(*)::BIGINT AS order_count FROM detail GROUP BY ALL)
) WHERE rnk <= 5
