SELECT * FROM (VALUES
    ('stg_orders', (SELECT count(*) FROM stg)),
    ('classify_feedback', (SELECT count(*) FROM classified)),
    ('dim_restaurant', (SELECT count(*) FROM d_restaurant)),
    ('dim_order_status', (SELECT count(*) FROM d_status)),
    ('dim_payment_mode', (SELECT count(*) FROM d_mode)),
    ('dim_category', (SELECT count(*) FROM d_category)),
    ('fct_orders', (SELECT count(*) FROM fact)),
    ('mart_ratings_distribution', (SELECT count(*) FROM hist)),
    ('mart_feedback_top_app', (SELECT count(*) FROM top_app)),
    ('mart_order_feedback_detail', (SELECT count(*) FROM detail))
) AS t(model, row_count)
