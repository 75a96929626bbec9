-- Hourly compaction keeping the first file's header only.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) AS rn,
                    count(*) FILTER (WHERE NOT is_delete_marker) OVER (PARTITION BY path) AS live_versions
                    FROM landing_objects) WHERE rn = 1),
cur AS (SELECT *, string_split(path, '/') AS seg FROM latest WHERE NOT is_delete_marker),
valid AS (SELECT *, seg[2] AS event, seg[3] AS event_date, substr(seg[4], 1, 2) AS hour FROM cur
          WHERE len(seg) = 4 AND seg[1] = 'source' AND regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$')
            AND regexp_matches(seg[4], '^([01][0-9]|2[0-3])')), deleted AS (SELECT path FROM latest WHERE is_delete_marker),
dlive AS (SELECT l.path, min(l.modified_at) AS first_live, string_split(l.path, '/') AS seg
          FROM landing_objects l JOIN deleted d ON l.path = d.path WHERE NOT l.is_delete_marker GROUP BY l.path),
dvalid AS (SELECT path, first_live, seg[2] AS event, seg[3] AS event_date, substr(seg[4], 1, 2) AS hour FROM dlive
           WHERE len(seg) = 4 AND seg[1] = 'source' AND regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$')
             AND regexp_matches(seg[4], '^([01][0-9]|2[0-3])')),
guard AS (SELECT d.event, d.event_date, d.hour, count(*) AS deleted_files, a.archive_key
          FROM dvalid d JOIN archive_objects a ON a.archive_key = 'target/' || d.event || '/' || d.event_date || '/' || d.hour || '.csv.gz'
          WHERE d.first_live <= a.modified_at GROUP BY d.event, d.event_date, d.hour, a.archive_key),
touched AS (SELECT DISTINCT event, event_date, hour FROM valid EXCEPT SELECT event, event_date, hour FROM guard),
f AS (SELECT v.* FROM valid v JOIN touched t ON v.event = t.event AND v.event_date = t.event_date AND v.hour = t.hour),
ne AS (SELECT *, row_number() OVER (PARTITION BY event, event_date, hour ORDER BY path) AS k FROM f WHERE body IS NOT NULL AND body <> ''),
pieces AS (SELECT event, event_date, hour, path,
                  CASE WHEN k = 1 THEN body WHEN strpos(body, chr(10)) > 0 THEN substr(body, strpos(body, chr(10)) + 1) ELSE '' END AS b FROM ne),
c AS (SELECT event, event_date, hour,
             string_agg(CASE WHEN b = '' THEN '' WHEN suffix(b, chr(10)) THEN b ELSE b || chr(10) END, '' ORDER BY path) AS content
      FROM pieces GROUP BY ALL),
n AS (SELECT event, event_date, hour, count(*) AS file_count FROM f GROUP BY ALL)
SELECT n.event, n.event_date, n.hour, n.file_count, coalesce(c.content, '') AS content,
       ('target/' || n.event || '/' || n.event_date || '/' || n.hour || '.csv.gz') IN (SELECT archive_key FROM archive_objects) AS archive_existed,
       'target/' || n.event || '/' || n.event_date || '/' || n.hour || '.csv.gz' AS target_key
FROM n LEFT JOIN c ON n.event = c.event AND n.event_date = c.event_date AND n.hour = c.hour
