-- Per reply day: matched quote-reply pairs and delay statistics in seconds.
WITH posts_d AS (SELECT *, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date FROM posts), x AS (SELECT r.tweet_date AS reply_date, date_diff('second', CASE WHEN regexp_matches(p.created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(replace(replace(p.created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END, CASE WHEN regexp_matches(r.created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(replace(replace(r.created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS delay
   FROM posts_d r JOIN posts p ON p.status_id = r.reply_to_status_id
   WHERE r.is_quote = 'TRUE' AND r.reply_to_status_id IS NOT NULL)
SELECT reply_date, count(*) AS pairs, count(delay) AS timed, count(*) FILTER (WHERE delay < 0) AS negative,
       min(delay) AS min_delay, max(delay) AS max_delay, avg(delay) AS mean_delay
FROM x GROUP BY reply_date
