SELECT file_id, src_line, ds, order_date, (ds - order_date)::INTEGER AS days_late
FROM staged_lines WHERE order_date IS NOT NULL AND ds - order_date >= 2
