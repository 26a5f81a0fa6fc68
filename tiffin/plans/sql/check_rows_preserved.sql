SELECT * FROM (SELECT (SELECT count(*) FROM stg) AS staging_rows, (SELECT count(*) FROM classified) AS intermediate_rows)
WHERE staging_rows <> intermediate_rows
