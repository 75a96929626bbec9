-- Per tag: first file day, matches that day, all matches, days used.
WITH posts_d AS (SELECT *, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date FROM posts), d AS (SELECT tag AS hashtag, tweet_date, count(*) AS n
   FROM (SELECT tweet_date, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS tag FROM posts_d WHERE text IS NOT NULL AND tweet_date <> '') GROUP BY ALL)
SELECT hashtag, min(tweet_date) AS first_date, arg_min(n, tweet_date) AS first_day_occurrences,
       CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS INTEGER) AS days
FROM d GROUP BY hashtag
