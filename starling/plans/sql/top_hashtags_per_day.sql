-- Ten most used tags per file day, ties by tag.
WITH posts_d AS (SELECT *, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date FROM posts), c AS (SELECT tweet_date, tag AS hashtag, count(*) AS occurrences
     FROM (SELECT tweet_date, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS tag FROM posts_d WHERE text IS NOT NULL) GROUP BY tweet_date, tag),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY tweet_date ORDER BY occurrences DESC, hashtag) AS INTEGER) AS rank FROM c)
SELECT tweet_date, rank, hashtag, occurrences FROM r WHERE rank <= 10
