-- Per file day and tag: matches, posts holding it, distinct users.
WITH posts_d AS (SELECT *, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date FROM posts), t AS (SELECT tweet_date, user_id, tag, count(*) AS n
      FROM (SELECT row_number() OVER () AS rid, tweet_date, user_id, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS tag FROM posts_d WHERE text IS NOT NULL)
      GROUP BY rid, tweet_date, user_id, tag)
SELECT tweet_date, tag AS hashtag, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS posts, count(DISTINCT user_id) AS users
FROM t GROUP BY tweet_date, tag
