, melted AS (
    UNPIVOT (SELECT file_id, src_line, ds, coalesce(Customer_id, '') AS "Customer_id", coalesce("date", '') AS "date", coalesce("time", '') AS "time",
                    coalesce(order_id, '') AS "order_id", coalesce(items, '') AS "items", coalesce(amount, '') AS "amount", coalesce(mode, '') AS "mode",
                    coalesce(restaurnt, '') AS "restaurnt", coalesce(Status, '') AS "Status", coalesce(ratings, '') AS "ratings", coalesce(feedback, '') AS "feedback"
             FROM lines)
    ON "Customer_id", "date", "time", "order_id", "items", "amount", "mode", "restaurnt", "Status", "ratings", "feedback"
    INTO NAME column_name VALUE sent
),
judged AS (
    SELECT m.ds, m.column_name, m.sent, m.sent IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') AS missing,
           CASE WHEN m.column_name IN ('amount', 'ratings') THEN try_cast(m.sent AS DOUBLE) IS NULL
                ELSE list_contains(s.reasons, lower(m.column_name)) END AS unreadable
    FROM melted m JOIN staged_lines s USING (file_id, src_line)
)
SELECT ds, column_name, count(*) AS line_count, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (NOT missing AND unreadable) AS unreadable_count, count(DISTINCT sent) FILTER (NOT missing) AS distinct_count
FROM judged GROUP BY ds, column_name
