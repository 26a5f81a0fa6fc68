SELECT r.restaurant_id, r.restaurant_name,
       count(f.order_id)::BIGINT AS order_count, count(f.ratings)::BIGINT AS rated_count, avg(f.ratings)::DOUBLE AS avg_rating,
       count(*) FILTER (WHERE f.feedback_sentiment = 'Negative')::BIGINT AS negative_count,
       count(*) FILTER (WHERE f.feedback_sentiment = 'Positive')::BIGINT AS positive_count,
       count(*) FILTER (WHERE s.order_status = 'Delivered')::BIGINT AS delivered_count,
       coalesce(sum(f.amount), 0)::BIGINT AS total_amount
FROM d_restaurant r LEFT JOIN fact f ON f.restaurant_id = r.restaurant_id
LEFT JOIN d_status s ON f.order_status_id = s.order_status_id
GROUP BY r.restaurant_id, r.restaurant_name
