SELECT * FROM (VALUES
    ('customer_id', (SELECT count(*) FROM stg WHERE customer_id IS NULL)),
    ('order_id', (SELECT count(*) FROM stg WHERE order_id IS NULL)),
    ('order_date', (SELECT count(*) FROM stg WHERE order_date IS NULL)),
    ('order_time', (SELECT count(*) FROM stg WHERE order_time IS NULL)),
    ('restaurant', (SELECT count(*) FROM stg WHERE restaurant IS NULL)),
    ('amount', (SELECT count(*) FROM stg WHERE amount IS NULL)),
    ('mode', (SELECT count(*) FROM stg WHERE mode IS NULL)),
    ('order_status', (SELECT count(*) FROM stg WHERE order_status IS NULL))
) AS t(column_name, null_count)
