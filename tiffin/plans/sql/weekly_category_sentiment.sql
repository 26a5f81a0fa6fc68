SELECT (f.order_date - ((dayofweek(f.order_date) + 6) % 7)::INTEGER) AS week_start, d.category,
       count(*)::BIGINT AS order_count, count(*) FILTER (WHERE d.feedback_sentiment = 'Negative')::BIGINT AS negative_count,
       (count(*) FILTER (WHERE d.feedback_sentiment = 'Negative')) / count(*)::DOUBLE AS negative_share
FROM detail d JOIN fact f USING (order_id) GROUP BY ALL
