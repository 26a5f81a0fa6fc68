SELECT s.*, f.first_ds
FROM stg s
JOIN (SELECT order_id, min(ds) AS first_ds FROM staged_lines WHERE len(reasons) = 0 GROUP BY order_id) f USING (order_id)
