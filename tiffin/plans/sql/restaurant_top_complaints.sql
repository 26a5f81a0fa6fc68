SELECT restaurant_name, rnk::INTEGER AS rank, feedback, order_count FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY order_count DESC, feedback ASC) AS rnk FROM (
        SELECT f.restaurant_id, r.restaurant_name, f.feedback, count(*)::BIGINT AS order_count
        FROM fact f JOIN d_restaurant r USING (restaurant_id)
        WHERE f.feedback_sentiment = 'Negative' GROUP BY ALL
    )
) WHERE rnk <= 3
