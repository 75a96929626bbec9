-- Ordinal of each quote-reply pair under its parent.
WITH r AS (SELECT * FROM posts WHERE reply_to_status_id IS NOT NULL AND is_quote = 'TRUE')
SELECT r.status_id AS reply_status_id, r.reply_to_status_id, r.created_at AS reply_created_at,
       CAST(row_number() OVER (PARTITION BY r.reply_to_status_id ORDER BY r.created_at NULLS FIRST, r.status_id NULLS FIRST, r.export_file NULLS FIRST, r.user_id NULLS FIRST, r.reply_to_user_id NULLS FIRST, p.created_at NULLS FIRST, p.export_file NULLS FIRST, p.user_id NULLS FIRST) AS INTEGER) AS tweet_number
FROM r JOIN posts p ON p.status_id = r.reply_to_status_id
