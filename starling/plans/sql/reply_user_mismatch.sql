-- Pairs whose recorded parent author is not the parent's user_id.
SELECT r.status_id AS reply_status_id, r.reply_to_status_id, r.reply_to_user_id AS recorded_user_id, p.user_id AS parent_user_id
FROM posts r JOIN posts p ON p.status_id = r.reply_to_status_id
WHERE r.reply_to_status_id IS NOT NULL AND r.reply_to_user_id IS DISTINCT FROM p.user_id
