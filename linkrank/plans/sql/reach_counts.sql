-- The exact number of nodes within 1 to 5 clicks of each node.
WITH RECURSIVE
-- include: _dump_graph
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
nodes AS (SELECT node FROM records UNION SELECT dst FROM edges),
reach(clicks, a, b) AS (
  SELECT 0, node, node FROM nodes
  UNION
  SELECT DISTINCT clicks + 1, a, coalesce(dst, b) FROM reach
  LEFT JOIN (SELECT src, dst FROM links UNION ALL SELECT node, node FROM nodes) l ON l.src = b WHERE clicks < 5
)
SELECT a AS node, clicks::INTEGER AS clicks, count(*)::DOUBLE AS reach_estimate FROM reach WHERE clicks > 0 GROUP BY a, clicks
