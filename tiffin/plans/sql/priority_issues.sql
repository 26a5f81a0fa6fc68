,
picked AS (
    SELECT category FROM detail WHERE feedback_sentiment = 'Negative'
    GROUP BY category ORDER BY count(*) DESC, category ASC LIMIT 1
)
SELECT category, rnk::INTEGER AS rank, feedback, order_count, rated_count, avg_rating,
       CASE WHEN rated_count > 0 THEN low / rated_count::DOUBLE END AS low_share
FROM (
    SELECT *, row_number() OVER (ORDER BY order_count DESC, feedback ASC) AS rnk FROM (
        SELECT category, feedback, count(*)::BIGINT AS order_count, count(ratings)::BIGINT AS rated_count,
               avg(ratings)::DOUBLE AS avg_rating, count(*) FILTER (WHERE ratings <= 2) AS low
        FROM detail WHERE feedback_sentiment = 'Negative' AND category = (SELECT category FROM picked)
        GROUP BY category, feedback
    )
) WHERE rnk <= 5
