-- Each reply with the addressee's handle as of the reply's time.
WITH p AS (SELECT *, CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts FROM posts),
s AS (SELECT user_id AS who, ts AS seen_at, max({'id': status_id, 'name': screen_name}).name AS name
      FROM p WHERE user_id IS NOT NULL AND screen_name IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT r.status_id, r.user_id, r.reply_to_user_id, s.name AS addressee_name, s.seen_at
FROM (SELECT * FROM p WHERE reply_to_user_id IS NOT NULL) r ASOF LEFT JOIN s ON r.reply_to_user_id = s.who AND r.ts >= s.seen_at
