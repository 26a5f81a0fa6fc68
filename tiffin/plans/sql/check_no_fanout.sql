SELECT * FROM (SELECT (SELECT count(*) FROM fact) AS fct_rows, (SELECT count(*) FROM classified) AS source_rows)
WHERE fct_rows <> source_rows
