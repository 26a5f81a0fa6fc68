SELECT substr(order_time, 1, 2)::INTEGER AS hour, count(*)::BIGINT AS order_count,
       avg(ratings)::DOUBLE AS avg_rating, avg(amount)::DOUBLE AS avg_amount
FROM fact GROUP BY 1
