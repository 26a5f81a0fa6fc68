SELECT order_date, count(*)::BIGINT AS order_count, count(ratings)::BIGINT AS rated_count, avg(ratings)::DOUBLE AS avg_rating,
       count(*) FILTER (WHERE feedback_sentiment = 'Negative')::BIGINT AS negative_count, sum(amount)::BIGINT AS total_amount
FROM fact GROUP BY order_date
