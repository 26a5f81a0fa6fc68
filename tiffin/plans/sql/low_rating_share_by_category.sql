SELECT category, count(ratings)::BIGINT AS rated_count, count(*) FILTER (WHERE ratings <= 2)::BIGINT AS low_count,
       CASE WHEN count(ratings) > 0 THEN (count(*) FILTER (WHERE ratings <= 2)) / count(ratings)::DOUBLE END AS low_share
FROM detail GROUP BY category
