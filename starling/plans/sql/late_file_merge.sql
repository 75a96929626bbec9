-- Hours whose archive is older than one of their current files.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) AS rn,
                    count(*) FILTER (WHERE NOT is_delete_marker) OVER (PARTITION BY path) AS live_versions
                    FROM landing_objects) WHERE rn = 1),
cur AS (SELECT *, string_split(path, '/') AS seg FROM latest WHERE NOT is_delete_marker),
valid AS (SELECT *, seg[2] AS event, seg[3] AS event_date, substr(seg[4], 1, 2) AS hour FROM cur
          WHERE len(seg) = 4 AND seg[1] = 'source' AND regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$')
            AND regexp_matches(seg[4], '^([01][0-9]|2[0-3])')),
late AS (SELECT v.event, v.event_date, v.hour, count(*) AS late_files FROM valid v
         JOIN archive_objects a ON a.archive_key = 'target/' || v.event || '/' || v.event_date || '/' || v.hour || '.csv.gz'
         WHERE v.modified_at > a.modified_at GROUP BY ALL),
h AS (SELECT event, event_date, hour, count(*) AS file_count, string_agg(CASE WHEN body IS NULL OR body = '' THEN '' WHEN suffix(body, chr(10)) THEN body ELSE body || chr(10) END, '' ORDER BY path) AS content FROM valid GROUP BY ALL)
SELECT late.event, late.event_date, late.hour, late.late_files, h.file_count, coalesce(h.content, '') AS content
FROM late JOIN h ON late.event = h.event AND late.event_date = h.event_date AND late.hour = h.hour
