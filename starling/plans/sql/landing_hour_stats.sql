-- Per hour: current files, bytes, data lines, versions, last change.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) AS rn,
                    count(*) FILTER (WHERE NOT is_delete_marker) OVER (PARTITION BY path) AS live_versions
                    FROM landing_objects) WHERE rn = 1),
cur AS (SELECT *, string_split(path, '/') AS seg FROM latest WHERE NOT is_delete_marker),
valid AS (SELECT *, seg[2] AS event, seg[3] AS event_date, substr(seg[4], 1, 2) AS hour FROM cur
          WHERE len(seg) = 4 AND seg[1] = 'source' AND regexp_matches(seg[3], '^\d{4}-\d{2}-\d{2}$')
            AND regexp_matches(seg[4], '^([01][0-9]|2[0-3])')),
lines AS (SELECT *, string_split(coalesce(body, ''), chr(10)) AS ls FROM valid),
trimmed AS (SELECT *, CASE WHEN ls[-1] = '' THEN ls[1:len(ls) - 1] ELSE ls END AS ls2 FROM lines)
SELECT event, event_date, hour, count(*) AS files, sum(size_bytes) AS bytes,
       CAST(sum(len(list_filter(ls2[2:], lambda x: regexp_replace(x, '\r$', '') <> ''))) AS BIGINT) AS data_lines,
       CAST(sum(live_versions) AS BIGINT) AS versions, max(modified_at) AS last_modified
FROM trimmed GROUP BY ALL
