, rated AS (SELECT * FROM detail WHERE ratings IS NOT NULL)
SELECT category, feedback, count(*) AS rated_count, avg(ratings) AS avg_rating,
       (SELECT avg(ratings) FROM rated) AS current_rating,
       (SELECT avg(CASE WHEN r.feedback_sentiment = 'Negative' AND r.category = n.category AND r.feedback = n.feedback
                        THEN (SELECT avg(ratings) FROM rated WHERE feedback_sentiment = 'Positive') ELSE r.ratings END)
        FROM rated r) AS rating_if_fixed
FROM rated n
WHERE feedback_sentiment = 'Negative'
GROUP BY category, feedback
