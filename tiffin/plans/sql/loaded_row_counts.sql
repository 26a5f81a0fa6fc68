SELECT f.ds, coalesce(sum(l.n), 0)::BIGINT AS row_count
FROM drop_files f
LEFT JOIN (SELECT file_id, count(*) AS n FROM lines GROUP BY file_id) l ON f.file_id = l.file_id AND f.file_id IN (SELECT file_id FROM accepted)
GROUP BY f.ds
