, ranked AS (
    SELECT l.*, f.landed_at,
           md5(concat_ws('|', l.customer_id, l.order_date, l.order_time, l.items::VARCHAR, l.mode, l.restaurant, l.order_status, coalesce(l.ratings, -1), l.feedback)) AS same
    FROM staged_lines l JOIN drop_files f USING (file_id)
    WHERE len(reasons) = 0
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY same ORDER BY ds DESC, landed_at DESC, file_id DESC, src_line DESC) AS age
    FROM ranked
),
spread AS (
    SELECT same, min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT amount) AS amount_count FROM ranked GROUP BY same
),
numbers AS (
    SELECT DISTINCT r.same, trim(d.order_id, ' ') AS order_no
    FROM ranked r JOIN order_drops d USING (file_id, src_line)
),
attempts AS (
    SELECT n.same, d.* REPLACE (nullif(lower(trim(d.area, ' ')), '') AS area)
    FROM numbers n JOIN deliveries d ON n.order_no = trim(d.order_no, ' ') AND n.order_no <> ''
),
delivered AS (
    SELECT l.order_id, l.ratings, l.feedback, count(*) AS attempt_count,
           coalesce(first(a.area ORDER BY attempt, delivery_id) FILTER (a.area IS NOT NULL), '') AS area,
           first(promised_at ORDER BY attempt, delivery_id) FILTER (promised_at IS NOT NULL) AS promised_at,
           min(delivered_at) AS delivered_at
    FROM attempts a JOIN latest l ON l.same = a.same AND l.age = 1
    GROUP BY ALL
),
timed AS (
    SELECT *, floor(date_diff('microsecond', promised_at, delivered_at) / 60000000)::BIGINT AS minutes_late FROM delivered
),
labelled AS (
    SELECT t.*, coalesce(c.category = 'Platform(Logistics)' AND c.feedback_sentiment = 'Negative', false) AS complaint
    FROM timed t JOIN classified c USING (order_id)
)
SELECT area, count(*) AS order_count, count(ratings) AS rated_count, avg(ratings) AS avg_rating,
       count_if(complaint)::BIGINT AS complaint_count, count_if(complaint) / count(*) AS complaint_share, avg(minutes_late) AS avg_minutes_late
FROM labelled GROUP BY area
