-- Per export file: its day, rows, and whether a dated folder disagrees.
SELECT export_file, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date, count(*) AS row_count,
       coalesce(regexp_extract(regexp_replace(export_file, '[^/]*$', ''), '\d{4}-\d{2}-\d{2}') NOT IN ('', CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END), false) AS dir_date_differs
FROM posts GROUP BY export_file
