-- Shortest click routes from the page that links to most targets.
WITH RECURSIVE
-- include: _dump_graph
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
nodes AS (SELECT node FROM records UNION SELECT dst FROM edges),
start AS (SELECT src FROM edges GROUP BY src ORDER BY count(DISTINCT dst) DESC, src LIMIT 1),
ways(node, clicks) AS (
  SELECT src, 0 FROM start
  UNION
  SELECT l.dst, w.clicks + 1 FROM ways w JOIN links l ON l.src = w.node WHERE w.clicks < 40
),
shortest AS (SELECT node, min(clicks)::INTEGER AS clicks FROM ways GROUP BY node),
before AS (
  SELECT l.dst AS node, min(l.src) AS previous FROM links l
  JOIN shortest a ON a.node = l.src JOIN shortest b ON b.node = l.dst AND b.clicks = a.clicks + 1 GROUP BY l.dst
)
SELECT n.node, s.clicks, b.previous FROM nodes n LEFT JOIN shortest s USING (node) LEFT JOIN before b USING (node)
