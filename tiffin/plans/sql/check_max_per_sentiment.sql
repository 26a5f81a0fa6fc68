SELECT feedback_sentiment, count(*)::BIGINT AS n FROM top_app GROUP BY feedback_sentiment HAVING count(*) > 5
