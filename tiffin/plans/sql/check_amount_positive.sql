SELECT order_id, amount FROM fact WHERE amount <= 0
