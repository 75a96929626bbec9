-- Share of each trimmed client in the file day's posts.
WITH posts_d AS (SELECT *, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date FROM posts), c AS (SELECT tweet_date, regexp_replace(source, '^\s+|\s+$', '', 'g') AS client, count(*) AS posts FROM posts_d GROUP BY ALL)
SELECT tweet_date, client, posts, posts / sum(posts) OVER (PARTITION BY tweet_date) AS share FROM c
