, per_order AS (
    SELECT DISTINCT rid, item, ratings, feedback_sentiment
    FROM (SELECT row_number() OVER () AS rid, ratings, feedback_sentiment, unnest(items) AS item FROM classified)
)
SELECT item, count(*)::BIGINT AS order_count, count(ratings)::BIGINT AS rated_count, avg(ratings) AS avg_rating,
       CASE WHEN count(ratings) > 0 THEN (count(*) FILTER (WHERE ratings <= 2)) / count(ratings)::DOUBLE END AS low_share,
       (count(*) FILTER (WHERE feedback_sentiment = 'Negative')) / count(*)::DOUBLE AS negative_share
FROM per_order GROUP BY item
