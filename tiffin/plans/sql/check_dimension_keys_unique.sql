SELECT 'dim_restaurant' AS dimension, 'restaurant_id' AS column_name, value, n FROM (SELECT restaurant_id::VARCHAR AS value, count(*)::BIGINT AS n FROM d_restaurant GROUP BY 1) WHERE value IS NULL OR n > 1
UNION ALL
SELECT 'dim_restaurant' AS dimension, 'restaurant_name' AS column_name, value, n FROM (SELECT restaurant_name::VARCHAR AS value, count(*)::BIGINT AS n FROM d_restaurant GROUP BY 1) WHERE value IS NULL OR n > 1
UNION ALL
SELECT 'dim_order_status' AS dimension, 'order_status_id' AS column_name, value, n FROM (SELECT order_status_id::VARCHAR AS value, count(*)::BIGINT AS n FROM d_status GROUP BY 1) WHERE value IS NULL OR n > 1
UNION ALL
SELECT 'dim_order_status' AS dimension, 'order_status' AS column_name, value, n FROM (SELECT order_status::VARCHAR AS value, count(*)::BIGINT AS n FROM d_status GROUP BY 1) WHERE value IS NULL OR n > 1
UNION ALL
SELECT 'dim_payment_mode' AS dimension, 'mode_id' AS column_name, value, n FROM (SELECT mode_id::VARCHAR AS value, count(*)::BIGINT AS n FROM d_mode GROUP BY 1) WHERE value IS NULL OR n > 1
UNION ALL
SELECT 'dim_payment_mode' AS dimension, 'mode' AS column_name, value, n FROM (SELECT mode::VARCHAR AS value, count(*)::BIGINT AS n FROM d_mode GROUP BY 1) WHERE value IS NULL OR n > 1
UNION ALL
SELECT 'dim_category' AS dimension, 'category_id' AS column_name, value, n FROM (SELECT category_id::VARCHAR AS value, count(*)::BIGINT AS n FROM d_category GROUP BY 1) WHERE value IS NULL OR n > 1
UNION ALL
SELECT 'dim_category' AS dimension, 'category' AS column_name, value, n FROM (SELECT category::VARCHAR AS value, count(*)::BIGINT AS n FROM d_category GROUP BY 1) WHERE value IS NULL OR n > 1
