-- Counts of the nine known defects, with their share of all rows.
WITH c AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE user_id IS NULL) AS null_user,
  count(*) FILTER (WHERE text IS NULL) AS null_text,
  count(*) FILTER (WHERE source IS NULL) AS null_source,
  count(*) FILTER (WHERE CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END IS NULL) AS bad_created_at,
  count(*) FILTER (WHERE NOT regexp_matches(export_file, '\d{4}-\d{2}-\d{2}')) AS undated_file,
  count(*) FILTER (WHERE is_quote IS NULL OR is_quote NOT IN ('TRUE', 'FALSE')) AS quote_flag_other,
  count(*) FILTER (WHERE reply_to_status_id = 'NA') AS reply_na,
  count(*) - count(DISTINCT to_json(posts)) AS repeated_row,
  count(*) - count(DISTINCT coalesce('v' || status_id, 'n')) AS repeated_id
  FROM posts)
SELECT check_name, failing, CASE WHEN rows > 0 THEN failing / rows ELSE 0.0 END AS share
FROM c UNPIVOT (failing FOR check_name IN (null_user, null_text, null_source, bad_created_at, undated_file, quote_flag_other, reply_na, repeated_row, repeated_id))
