-- Archived hours that lost an already compacted file.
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
          WHERE d.first_live <= a.modified_at GROUP BY d.event, d.event_date, d.hour, a.archive_key)
SELECT event, event_date, hour, deleted_files, archive_key FROM guard
