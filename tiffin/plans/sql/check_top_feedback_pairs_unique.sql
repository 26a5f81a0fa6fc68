SELECT feedback_sentiment, feedback, count(*)::BIGINT AS n FROM top_app GROUP BY ALL HAVING count(*) > 1
