SELECT order_status, count(*)::BIGINT AS line_count FROM cleaned
WHERE order_status NOT IN ('Delivered', 'Cancelled', 'Not delivered', 'On Hold') GROUP BY order_status
