-- Pairs of users with two or more pairs of posts that share a hashtag within a minute.
WITH p AS (
  SELECT user_id, status_id, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS tag,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$') THEN epoch(TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP)) END AS at
  FROM posts WHERE user_id IS NOT NULL AND text IS NOT NULL)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT (a.status_id, b.status_id)) AS joint_posts, count(DISTINCT a.tag) AS shared_tags
FROM p a JOIN p b ON a.tag = b.tag AND a.user_id < b.user_id AND a.status_id <> b.status_id AND abs(a.at - b.at) <= 60
GROUP BY ALL HAVING count(DISTINCT (a.status_id, b.status_id)) >= 2
