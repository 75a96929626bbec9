-- Present state of every path, deleted ones included.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) AS rn FROM landing_objects),
agg AS (SELECT path, count(*) AS versions, count(DISTINCT coalesce(body, '')) FILTER (WHERE NOT is_delete_marker) AS bodies,
               count(*) FILTER (WHERE NOT is_delete_marker) AS live FROM landing_objects GROUP BY path)
SELECT r.path, r.version_id, r.modified_at, r.size_bytes, r.is_delete_marker AS deleted, agg.versions,
       agg.live >= 2 AND agg.bodies >= 2 AS rewritten
FROM r JOIN agg ON r.path = agg.path WHERE r.rn = 1
