-- The merged handle dimension equals the history over all posts.
WITH b AS (SELECT user_id, created_at, status_id, screen_name FROM posts
           WHERE user_id IS NOT NULL AND screen_name IS NOT NULL AND created_at IS NOT NULL),
l AS (SELECT *, lag(screen_name) OVER w AS prev, row_number() OVER w AS rn FROM b
      WINDOW w AS (PARTITION BY user_id ORDER BY created_at, status_id NULLS FIRST, screen_name)),
s AS (SELECT *, sum(CASE WHEN prev IS NOT DISTINCT FROM screen_name THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run FROM l),
runs AS (SELECT user_id, run, first(screen_name) AS screen_name, min(created_at) AS valid_from, count(*) AS posts FROM s GROUP BY user_id, run)
SELECT user_id, screen_name, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY run) AS valid_to, posts,
       lead(run) OVER (PARTITION BY user_id ORDER BY run) IS NULL AS is_current
FROM runs
