-- Per thread root with a reply: posts, deepest chain and distinct users.
WITH RECURSIVE ids AS (SELECT DISTINCT status_id AS node FROM posts WHERE status_id IS NOT NULL),
par AS (SELECT p.status_id AS node, min(p.reply_to_status_id) AS parent
        FROM posts p JOIN ids ON ids.node = p.reply_to_status_id
        WHERE p.status_id IS NOT NULL GROUP BY p.status_id),
nodes AS (SELECT ids.node, par.parent FROM ids LEFT JOIN par ON ids.node = par.node),
walk(node, cur, steps) AS (
  SELECT node, node, 0 FROM nodes
  UNION ALL
  SELECT w.node, n.parent, w.steps + 1 FROM walk w JOIN nodes n ON n.node = w.cur
  WHERE n.parent IS NOT NULL AND w.steps < 5000
),
ends AS (SELECT w.node, w.cur AS root, w.steps FROM walk w JOIN nodes n ON n.node = w.cur WHERE n.parent IS NULL),
sizes AS (SELECT root, count(*) AS posts, CAST(max(steps) AS INTEGER) AS max_depth FROM ends GROUP BY root HAVING count(*) >= 2),
users AS (SELECT e.root, count(DISTINCT p.user_id) AS users FROM ends e JOIN posts p ON p.status_id = e.node GROUP BY e.root)
SELECT sizes.root AS root_status_id, sizes.posts, sizes.max_depth, coalesce(users.users, 0) AS users
FROM sizes LEFT JOIN users ON sizes.root = users.root
