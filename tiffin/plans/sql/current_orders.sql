, ranked AS (
    SELECT l.*, f.landed_at,
           md5(concat_ws('|', l.customer_id, l.order_date, l.order_time, l.items::VARCHAR, l.mode, l.restaurant, l.order_status, coalesce(l.ratings, -1), l.feedback)) AS same
    FROM staged_lines l JOIN drop_files f USING (file_id)
    WHERE len(reasons) = 0
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY same ORDER BY ds DESC, landed_at DESC, file_id DESC, src_line DESC) AS age
    FROM ranked
),
spread AS (
    SELECT same, min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT amount) AS amount_count FROM ranked GROUP BY same
)
SELECT customer_id, order_date, order_time, order_id, items, mode, restaurant, amount, order_status, ratings, feedback,
       first_ds, last_ds, amount_count
FROM latest JOIN spread USING (same) WHERE age = 1
