SELECT ratings, count(*)::BIGINT AS line_count FROM typed WHERE ratings < 1 OR ratings > 5 GROUP BY ratings
