-- Reply author to parent author, with reply and quote-reply counts.
SELECT r.user_id AS from_user, p.user_id AS to_user, count(*) AS replies, count(*) FILTER (WHERE r.is_quote = 'TRUE') AS quote_replies
FROM posts r JOIN posts p ON p.status_id = r.reply_to_status_id
WHERE r.reply_to_status_id IS NOT NULL AND r.user_id IS NOT NULL AND p.user_id IS NOT NULL
GROUP BY r.user_id, p.user_id
