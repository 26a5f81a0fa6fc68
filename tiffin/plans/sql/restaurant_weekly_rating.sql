SELECT (f.order_date - ((dayofweek(f.order_date) + 6) % 7)::INTEGER) AS week_start, r.restaurant_name,
       count(*)::BIGINT AS order_count, count(f.ratings)::BIGINT AS rated_count, avg(f.ratings)::DOUBLE AS avg_rating,
       count(*) FILTER (WHERE f.feedback_sentiment = 'Negative')::BIGINT AS negative_count,
       (count(*) FILTER (WHERE f.feedback_sentiment = 'Negative')) / count(*)::DOUBLE AS negative_share
FROM fact f LEFT JOIN d_restaurant r USING (restaurant_id) GROUP BY ALL
