-- Quote-replies (flag exactly TRUE) paired with every parent row; delay and ordinal.
WITH posts_d AS (SELECT *, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date FROM posts),
r AS (SELECT * FROM posts_d WHERE reply_to_status_id IS NOT NULL AND is_quote = 'TRUE')
SELECT r.tweet_date AS reply_date, r.user_id AS reply_user_id, r.reply_to_user_id AS original_user_id,
       CASE WHEN regexp_matches(r.created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(replace(replace(r.created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END - CASE WHEN regexp_matches(p.created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(replace(replace(p.created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS reply_delay,
       CAST(row_number() OVER (PARTITION BY r.reply_to_status_id ORDER BY r.created_at NULLS FIRST, r.status_id NULLS FIRST, r.export_file NULLS FIRST, r.user_id NULLS FIRST, r.reply_to_user_id NULLS FIRST, p.created_at NULLS FIRST, p.export_file NULLS FIRST, p.user_id NULLS FIRST) AS INTEGER) AS tweet_number
FROM r JOIN posts p ON p.status_id = r.reply_to_status_id
