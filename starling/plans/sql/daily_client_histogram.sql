-- Per user-day: map of exact client text to row count, and rows with no client.
WITH posts_d AS (SELECT *, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date FROM posts), src AS (SELECT tweet_date, user_id, source, CAST(count(*) AS INTEGER) AS n
             FROM posts_d WHERE source IS NOT NULL GROUP BY tweet_date, user_id, source),
hist AS (SELECT tweet_date, user_id, map_from_entries(list({'k': source, 'v': n} ORDER BY source)) AS tweet_sources
         FROM src GROUP BY tweet_date, user_id),
ud AS (SELECT tweet_date, user_id, count(*) FILTER (WHERE source IS NULL) AS null_sources FROM posts_d GROUP BY tweet_date, user_id)
SELECT ud.tweet_date, ud.user_id,
       coalesce(hist.tweet_sources, map_from_entries([]::STRUCT(k VARCHAR, v INTEGER)[])) AS tweet_sources,
       ud.null_sources
FROM ud LEFT JOIN hist ON ud.tweet_date = hist.tweet_date AND ud.user_id IS NOT DISTINCT FROM hist.user_id
