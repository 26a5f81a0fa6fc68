SELECT category, count(*)::BIGINT AS order_count, count(ratings)::BIGINT AS rated_count, avg(ratings)::DOUBLE AS avg_rating
FROM detail GROUP BY category
