-- One row per tag occurrence with its 1-based position.
WITH posts_d AS (SELECT *, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date FROM posts)
SELECT status_id, user_id, tweet_date, CAST(pos AS INTEGER) AS position, tags[pos] AS hashtag
FROM (SELECT status_id, user_id, tweet_date, regexp_extract_all(text, '#[A-Za-z0-9_]+') AS tags FROM posts_d WHERE text IS NOT NULL) t,
     range(1, len(tags) + 1) AS r(pos)
