-- Ids on two or more rows: rows, distinct rows, distinct files.
SELECT status_id, count(*) AS row_count, count(DISTINCT to_json(posts)) AS distinct_rows, count(DISTINCT export_file) AS export_files
FROM posts GROUP BY status_id HAVING count(*) >= 2
