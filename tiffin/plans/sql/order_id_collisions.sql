SELECT short_id, count(*)::BIGINT AS orders FROM (
    SELECT substr(upper(md5(customer_id || strftime(order_date, '%Y-%m-%d') || order_time || amount::VARCHAR ||
                             array_to_string(items, ':') || restaurant || mode || order_status || ratings::VARCHAR || feedback)), 1, 5) AS short_id
    FROM stg
) WHERE short_id IS NOT NULL GROUP BY short_id HAVING count(*) >= 2
