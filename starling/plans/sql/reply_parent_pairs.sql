-- Each reply beside each parent row, unmatched replies kept.
SELECT r.status_id AS reply_status_id, r.user_id AS reply_user_id, r.created_at AS reply_created_at, r.reply_to_status_id,
       p.user_id AS parent_user_id, p.created_at AS parent_created_at, p.status_id IS NOT NULL AS matched
FROM posts r LEFT JOIN posts p ON p.status_id = r.reply_to_status_id
WHERE r.reply_to_status_id IS NOT NULL
