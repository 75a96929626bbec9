-- Every valid non-marker landing version, once.
WITH v AS (SELECT *, string_split(path, '/') AS seg FROM landing_objects WHERE NOT is_delete_marker)
SELECT version_id, path, seg[2] AS event, seg[3] AS event_date, substr(seg[4], 1, 2) AS hour, modified_at, size_bytes
FROM v WHERE len(seg) = 4 AND seg[1] = 'source' AND regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$')
  AND regexp_matches(seg[4], '^([01][0-9]|2[0-3])')
