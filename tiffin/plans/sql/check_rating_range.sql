SELECT order_id, ratings FROM fact WHERE ratings < 1 OR ratings > 5
