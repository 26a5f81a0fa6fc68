SELECT file_id, ds,
    list_filter(['Customer_id', 'date', 'time', 'order_id', 'items', 'amount', 'mode', 'restaurnt', 'Status', 'ratings', 'feedback'],
                lambda r: NOT coalesce(list_contains(hdr, r), false)) AS missing,
    list_filter(hdr, lambda h: NOT coalesce(list_contains(['Customer_id', 'date', 'time', 'order_id', 'items', 'amount', 'mode', 'restaurnt', 'Status', 'ratings', 'feedback'], h), false)) AS extra,
    len(list_filter(['Customer_id', 'date', 'time', 'order_id', 'items', 'amount', 'mode', 'restaurnt', 'Status', 'ratings', 'feedback'],
                lambda r: NOT coalesce(list_contains(hdr, r), false))) = 0 AS accepted
FROM (
    SELECT file_id, ds,
           list_transform(coalesce(header, []::VARCHAR[]),
               lambda h, i: CASE WHEN i = 1 AND starts_with(h, chr(65279)) THEN substr(h, 2) ELSE h END) AS hdr
    FROM drop_files
)
