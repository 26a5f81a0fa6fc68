SELECT 'category' AS column_name, category AS value, count(*)::BIGINT AS n FROM classified
    WHERE category NOT IN ('Merchant (Food Quality)', 'Platform(Logistics)', 'App & System', 'Pricing', 'Overall', 'Unclassified') GROUP BY category
UNION ALL SELECT 'feedback_sentiment', feedback_sentiment, count(*) FROM classified
    WHERE feedback_sentiment NOT IN ('Negative', 'Positive', 'Unclassified') GROUP BY feedback_sentiment
