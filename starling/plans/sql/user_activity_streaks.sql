-- Runs of consecutive file days per user.
WITH x AS (SELECT user_id, TRY_CAST(nullif(CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END, '') AS DATE) AS day FROM posts WHERE user_id IS NOT NULL),
d AS (SELECT user_id, day, count(*) AS n FROM x WHERE day IS NOT NULL GROUP BY user_id, day),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT user_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days, CAST(sum(n) AS BIGINT) AS posts
FROM g GROUP BY user_id, grp
