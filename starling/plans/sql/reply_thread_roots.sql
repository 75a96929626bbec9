-- Root and depth of each post's reply chain; chains into a cycle have none.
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
ends AS (SELECT w.node, w.cur, w.steps FROM walk w JOIN nodes n ON n.node = w.cur WHERE n.parent IS NULL)
SELECT nodes.node AS status_id, ends.cur AS root_status_id, CAST(ends.steps AS INTEGER) AS depth,
       nodes.parent IS NOT NULL AS is_reply
FROM nodes LEFT JOIN ends ON nodes.node = ends.node
