-- Versions per scheduled run (failed and skipped runs hand theirs on) and hours rebuilt.
WITH v AS (SELECT *, string_split(path, '/') AS seg FROM landing_objects WHERE NOT is_delete_marker),
ok AS (SELECT seg[2] AS event, seg[3] AS event_date, substr(seg[4], 1, 2) AS hour, modified_at FROM v
       WHERE len(seg) = 4 AND seg[1] = 'source' AND regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$')
         AND regexp_matches(seg[4], '^([01][0-9]|2[0-3])')),
runs AS (SELECT r.*, (SELECT min(t.run_id) FROM compaction_runs t WHERE t.run_id >= r.run_id AND t.state IN ('success', 'running')) AS taker
         FROM compaction_runs r),
x AS (SELECT runs.taker AS run_id, ok.event, ok.event_date, ok.hour FROM ok JOIN runs
      ON runs.interval_start <= ok.modified_at AND ok.modified_at < runs.interval_end WHERE runs.taker IS NOT NULL)
SELECT run_id, event, event_date, hour, count(*) AS new_files,
       ('target/' || event || '/' || event_date || '/' || hour || '.csv.gz') IN (SELECT archive_key FROM archive_objects) AS archive_existed
FROM x GROUP BY ALL
