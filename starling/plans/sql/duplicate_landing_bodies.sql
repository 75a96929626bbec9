-- Groups of current valid files with identical non-empty bodies.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) AS rn,
                    count(*) FILTER (WHERE NOT is_delete_marker) OVER (PARTITION BY path) AS live_versions
                    FROM landing_objects) WHERE rn = 1),
cur AS (SELECT *, string_split(path, '/') AS seg FROM latest WHERE NOT is_delete_marker),
valid AS (SELECT *, seg[2] AS event, seg[3] AS event_date, substr(seg[4], 1, 2) AS hour FROM cur
          WHERE len(seg) = 4 AND seg[1] = 'source' AND regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$')
            AND regexp_matches(seg[4], '^([01][0-9]|2[0-3])'))
SELECT list(path ORDER BY path)[1] AS first_path, list(path ORDER BY path) AS paths, count(*) AS files, max(strlen(body)) AS size_bytes
FROM valid WHERE body IS NOT NULL AND body <> '' GROUP BY body HAVING count(*) >= 2
