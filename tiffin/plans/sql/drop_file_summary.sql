SELECT v.file_id, v.ds, v.accepted,
       coalesce(p.lines, 0)::BIGINT AS lines,
       (coalesce(p.rows_, 0) - coalesce(p.lines, 0))::BIGINT AS repeated_lines,
       coalesce(b.bad, 0)::BIGINT AS bad_lines,
       v.landed_at::DATE > v.ds AS landed_late
FROM (
    SELECT file_id, ds, landed_at,
           len(list_filter(['Customer_id', 'date', 'time', 'order_id', 'items', 'amount', 'mode', 'restaurnt', 'Status', 'ratings', 'feedback'],
               lambda r: NOT coalesce(list_contains(list_transform(coalesce(header, []::VARCHAR[]),
                   lambda h, i: CASE WHEN i = 1 AND starts_with(h, chr(65279)) THEN substr(h, 2) ELSE h END), r), false))) = 0 AS accepted
    FROM drop_files
) v
LEFT JOIN (SELECT file_id, count(DISTINCT src_line) AS lines, count(*) AS rows_ FROM order_drops GROUP BY file_id) p ON v.file_id = p.file_id
LEFT JOIN (SELECT file_id, count(*) AS bad FROM staged_lines WHERE len(reasons) > 0 GROUP BY file_id) b ON v.file_id = b.file_id
