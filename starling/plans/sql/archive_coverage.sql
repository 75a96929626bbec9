-- Landing hours against archived hours.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) AS rn,
                    count(*) FILTER (WHERE NOT is_delete_marker) OVER (PARTITION BY path) AS live_versions
                    FROM landing_objects) WHERE rn = 1),
cur AS (SELECT *, string_split(path, '/') AS seg FROM latest WHERE NOT is_delete_marker),
valid AS (SELECT *, seg[2] AS event, seg[3] AS event_date, substr(seg[4], 1, 2) AS hour FROM cur
          WHERE len(seg) = 4 AND seg[1] = 'source' AND regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$')
            AND regexp_matches(seg[4], '^([01][0-9]|2[0-3])')),
fh AS (SELECT event, event_date, hour, count(*) AS files, max(modified_at) AS newest FROM valid GROUP BY ALL),
ah AS (SELECT regexp_extract(archive_key, '^target/([^/]+)/(\d{4}-\d{2}-\d{2})/([01][0-9]|2[0-3])\.csv\.gz$', 1) AS event,
              regexp_extract(archive_key, '^target/([^/]+)/(\d{4}-\d{2}-\d{2})/([01][0-9]|2[0-3])\.csv\.gz$', 2) AS event_date,
              regexp_extract(archive_key, '^target/([^/]+)/(\d{4}-\d{2}-\d{2})/([01][0-9]|2[0-3])\.csv\.gz$', 3) AS hour,
              max(modified_at) AS archive_modified_at
       FROM archive_objects WHERE regexp_matches(archive_key, '^target/([^/]+)/(\d{4}-\d{2}-\d{2})/([01][0-9]|2[0-3])\.csv\.gz$')
       GROUP BY 1, 2, 3)
SELECT coalesce(fh.event, ah.event) AS event, coalesce(fh.event_date, ah.event_date) AS event_date, coalesce(fh.hour, ah.hour) AS hour,
       coalesce(fh.files, 0) AS files, ah.archive_modified_at IS NOT NULL AS has_archive, ah.archive_modified_at,
       coalesce(ah.archive_modified_at IS NOT NULL AND fh.newest > ah.archive_modified_at, false) AS stale
FROM fh FULL OUTER JOIN ah ON fh.event = ah.event AND fh.event_date = ah.event_date AND fh.hour = ah.hour
