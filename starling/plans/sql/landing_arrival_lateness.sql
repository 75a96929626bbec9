-- Lateness of every valid version against the end of its named hour.
WITH v AS (SELECT *, string_split(path, '/') AS seg FROM landing_objects WHERE NOT is_delete_marker),
ok AS (SELECT seg[2] AS event, modified_at,
              TRY_CAST(seg[3] || ' ' || substr(seg[4], 1, 2) || ':00:00+00' AS TIMESTAMPTZ) AS hs
       FROM v WHERE len(seg) = 4 AND seg[1] = 'source' AND regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$')
         AND regexp_matches(seg[4], '^([01][0-9]|2[0-3])')),
l AS (SELECT event, epoch_us(modified_at) - epoch_us(hs) - 3600000000 AS late_us FROM ok WHERE hs IS NOT NULL)
SELECT event, CASE WHEN late_us <= 0 THEN 'on_time' WHEN late_us <= 86400000000 THEN 'same_day' ELSE 'later' END AS bucket,
       count(*) AS versions, CAST(trunc(max(late_us) / 1000000) AS BIGINT) AS max_lateness
FROM l GROUP BY 1, 2
