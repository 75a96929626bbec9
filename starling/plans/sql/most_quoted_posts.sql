-- The hundred parent ids with the most quote-replies.
WITH c AS (SELECT reply_to_status_id, count(*) AS quote_replies, count(DISTINCT user_id) AS replying_users
           FROM posts WHERE is_quote = 'TRUE' AND reply_to_status_id IS NOT NULL AND reply_to_status_id <> 'NA'
           GROUP BY reply_to_status_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY quote_replies DESC, reply_to_status_id) AS INTEGER) AS rank FROM c)
SELECT rank, reply_to_status_id, quote_replies, replying_users,
       EXISTS (SELECT 1 FROM posts p WHERE p.status_id = r.reply_to_status_id) AS present
FROM r WHERE rank <= 100
