-- Posts, users and quotes per UTC creation hour.
SELECT date_trunc('hour', t) AS hour_start, count(*) AS posts, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE is_quote = 'TRUE') AS quotes
FROM (SELECT CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t, user_id, is_quote FROM posts) WHERE t IS NOT NULL GROUP BY 1
