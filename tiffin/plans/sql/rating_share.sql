SELECT ratings, count(*)::BIGINT AS order_count, count(*) / (SELECT count(*) FROM detail)::DOUBLE AS share
FROM detail GROUP BY ratings
