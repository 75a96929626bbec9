-- Current paths that cannot be placed in an event hour.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) AS rn,
                    count(*) FILTER (WHERE NOT is_delete_marker) OVER (PARTITION BY path) AS live_versions
                    FROM landing_objects) WHERE rn = 1),
cur AS (SELECT *, string_split(path, '/') AS seg FROM latest WHERE NOT is_delete_marker),
valid AS (SELECT *, seg[2] AS event, seg[3] AS event_date, substr(seg[4], 1, 2) AS hour FROM cur
          WHERE len(seg) = 4 AND seg[1] = 'source' AND regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$')
            AND regexp_matches(seg[4], '^([01][0-9]|2[0-3])'))
SELECT path,
       CASE WHEN len(seg) <> 4 OR seg[1] <> 'source' THEN 'segments'
            WHEN NOT regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$') THEN 'date' ELSE 'hour' END AS reason,
       modified_at, size_bytes
FROM cur WHERE path NOT IN (SELECT path FROM valid)
