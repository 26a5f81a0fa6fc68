SELECT customer_id, count(*)::BIGINT AS order_count, min(order_date) AS first_order, max(order_date) AS last_order,
       count(ratings)::BIGINT AS rated_count, avg(ratings)::DOUBLE AS avg_rating, sum(amount)::BIGINT AS total_amount
FROM fact GROUP BY customer_id
