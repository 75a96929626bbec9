-- Rows whose handle differs from the previous row's handle of the same user.
SELECT user_id, screen_name, old_screen_name, change_date FROM (
  SELECT user_id, screen_name, substr(created_at, 1, 10) AS change_date,
         lag(screen_name) OVER (PARTITION BY user_id ORDER BY created_at NULLS FIRST, status_id NULLS FIRST, screen_name NULLS FIRST) AS old_screen_name
  FROM posts)
WHERE screen_name <> old_screen_name
