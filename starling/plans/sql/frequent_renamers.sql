-- Users with handle changes: count, distinct names, first and last change day.
WITH l AS (SELECT user_id, screen_name, created_at,
                  lag(screen_name) OVER (PARTITION BY user_id ORDER BY created_at NULLS FIRST, status_id NULLS FIRST, screen_name NULLS FIRST) AS prev
           FROM posts),
c AS (SELECT user_id, count(*) AS changes, min(substr(created_at, 1, 10)) AS first_change, max(substr(created_at, 1, 10)) AS last_change
      FROM l WHERE screen_name <> prev GROUP BY user_id),
n AS (SELECT user_id, count(DISTINCT screen_name) AS distinct_names FROM posts GROUP BY user_id)
SELECT c.user_id, c.changes, n.distinct_names, c.first_change, c.last_change
FROM c JOIN n ON c.user_id IS NOT DISTINCT FROM n.user_id
