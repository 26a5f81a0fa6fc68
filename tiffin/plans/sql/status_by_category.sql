SELECT s.order_status, k.category, f.feedback_sentiment, count(*)::BIGINT AS order_count
FROM fact f JOIN d_status s USING (order_status_id) JOIN d_category k USING (category_id) GROUP BY ALL
