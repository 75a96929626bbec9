-- Unordered pairs of distinct tags in the same post.
WITH d AS (SELECT row_number() OVER () AS rid, user_id, list_distinct(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS tags FROM posts WHERE text IS NOT NULL),
u AS (SELECT rid, user_id, unnest(tags) AS tag FROM d)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, count(DISTINCT a.user_id) AS users
FROM u a JOIN u b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY a.tag, b.tag
