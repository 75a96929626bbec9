-- Per user and tag: uses, share of the user's tags over share of all tags, and its rank.
WITH t AS (SELECT user_id, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS hashtag FROM posts WHERE user_id IS NOT NULL AND text IS NOT NULL),
u AS (SELECT user_id, hashtag, count(*) AS uses FROM t GROUP BY ALL),
s AS (SELECT *, sum(uses) OVER (PARTITION BY user_id) AS by_user, sum(uses) OVER (PARTITION BY hashtag) AS by_all, sum(uses) OVER () AS total FROM u)
SELECT user_id, hashtag, uses, CAST(uses * total AS DOUBLE) / CAST(by_user * by_all AS DOUBLE) AS lift,
       CAST(rank() OVER (PARTITION BY user_id ORDER BY CAST(uses AS DOUBLE) / CAST(by_all AS DOUBLE) DESC) AS INTEGER) AS lift_rank
FROM s
