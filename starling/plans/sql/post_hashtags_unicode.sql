-- Tags with letters of any script, combining marks, digits and connectors.
SELECT status_id, export_file, regexp_extract_all(text, '#[\p{L}\p{M}\p{Nd}\p{Pc}]+') AS hashtags
FROM posts WHERE text IS NOT NULL
