-- Rows whose file day differs from their UTC creation day.
WITH posts_d AS (SELECT *, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date FROM posts), d AS (SELECT status_id, export_file, tweet_date, CAST(CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS DATE) AS created_date FROM posts_d)
SELECT status_id, export_file, tweet_date, created_date, CAST(CAST(tweet_date AS DATE) - created_date AS INTEGER) AS days_late
FROM d WHERE created_date IS NOT NULL AND tweet_date <> '' AND CAST(tweet_date AS DATE) <> created_date
