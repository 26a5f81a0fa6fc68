SELECT * FROM (SELECT (SELECT coalesce(sum(order_ratings), 0)::BIGINT FROM hist) AS histogram_total,
                      (SELECT count(ratings) FROM fact) AS rated_orders)
WHERE histogram_total <> rated_orders
