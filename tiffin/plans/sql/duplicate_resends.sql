SELECT order_id, count(*)::BIGINT AS line_count, count(DISTINCT file_id)::BIGINT AS file_count,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM staged_lines WHERE len(reasons) = 0
GROUP BY order_id HAVING count(*) >= 2
