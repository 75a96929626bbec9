-- Each user's handle on the latest row, last seen time and names used.
SELECT user_id,
       arg_max(screen_name, struct_pack(a := coalesce(created_at, ''), an := created_at IS NOT NULL, b := coalesce(status_id, ''), bn := status_id IS NOT NULL, c := screen_name)) AS screen_name,
       arg_max(created_at, struct_pack(a := coalesce(created_at, ''), an := created_at IS NOT NULL, b := coalesce(status_id, ''), bn := status_id IS NOT NULL, c := screen_name)) AS last_seen,
       count(DISTINCT screen_name) AS names_used
FROM posts WHERE user_id IS NOT NULL AND screen_name IS NOT NULL GROUP BY user_id
