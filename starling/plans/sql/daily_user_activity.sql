-- One row per post with text: its user-day's count, client map and greatest handle.
WITH posts_d AS (SELECT *, CASE WHEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') <> '' THEN regexp_extract(regexp_extract(export_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS tweet_date FROM posts), src AS (SELECT tweet_date, user_id, source, CAST(count(*) AS INTEGER) AS n
             FROM posts_d WHERE source IS NOT NULL GROUP BY tweet_date, user_id, source),
hist AS (SELECT tweet_date, user_id, map_from_entries(list({'k': source, 'v': n} ORDER BY source)) AS tweet_sources
         FROM src GROUP BY tweet_date, user_id),
ud AS (SELECT tweet_date, user_id, count(*) AS num_tweets, max(screen_name) AS screen_name FROM posts_d GROUP BY tweet_date, user_id)
SELECT p.tweet_date, p.user_id, ud.num_tweets, regexp_extract_all(p.text, '#[A-Za-z0-9_]+') AS hashtags,
       coalesce(hist.tweet_sources, map_from_entries([]::STRUCT(k VARCHAR, v INTEGER)[])) AS tweet_sources,
       ud.screen_name
FROM posts_d p
JOIN ud ON p.tweet_date = ud.tweet_date AND p.user_id IS NOT DISTINCT FROM ud.user_id
LEFT JOIN hist ON p.tweet_date = hist.tweet_date AND p.user_id IS NOT DISTINCT FROM hist.user_id
WHERE p.text IS NOT NULL
