SELECT order_id, array_to_string(items, ':') AS items FROM stg WHERE len(items) = 0
