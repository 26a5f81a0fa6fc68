SELECT order_id, count(*)::BIGINT AS row_count FROM stg GROUP BY order_id HAVING count(*) > 1
