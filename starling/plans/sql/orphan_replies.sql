-- Replies whose parent id is no post's id, by kind of id.
SELECT status_id, user_id, reply_to_status_id,
       CASE WHEN reply_to_status_id = 'NA' THEN 'na' WHEN regexp_matches(reply_to_status_id, '[^0-9]') THEN 'not_numeric' ELSE 'missing' END AS kind
FROM posts r
WHERE reply_to_status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.status_id = r.reply_to_status_id)
