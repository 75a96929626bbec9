-- Rows flagged exactly TRUE as quotes.
SELECT status_id, user_id, created_at, reply_to_status_id, reply_to_user_id, export_file FROM posts WHERE is_quote = 'TRUE'
