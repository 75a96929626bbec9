-- Each hashtag's use on a day against its mean over the seven days before.
WITH dated AS (SELECT try_cast(CASE WHEN regexp_matches(string_split(export_file, '/')[-1], '\d{4}-\d{2}-\d{2}')
                 THEN regexp_extract(string_split(export_file, '/')[-1], '\d{4}-\d{2}-\d{2}')
                 ELSE regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') END AS DATE) AS d, text FROM posts),
first_day AS (SELECT min(d) AS first FROM dated),
tags AS (SELECT d, tag, count(*) AS n FROM (SELECT d, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS tag FROM dated WHERE d IS NOT NULL) GROUP BY ALL),
means AS (SELECT t.d, t.tag, t.n, CASE WHEN t.d > first THEN
            coalesce((SELECT sum(b.n) FROM tags b WHERE b.tag = t.tag AND b.d < t.d AND b.d >= t.d - 7), 0) / least(7, t.d - first) END AS baseline
          FROM tags t, first_day)
SELECT d, tag, n, baseline, (n - baseline) / sqrt(baseline + 1) FROM means
