-- Handles used by two or more user ids.
SELECT screen_name, count(DISTINCT user_id) AS users, count(*) AS posts
FROM posts WHERE user_id IS NOT NULL AND screen_name IS NOT NULL GROUP BY screen_name HAVING count(DISTINCT user_id) >= 2
