-- The core of the link graph, what leads there, what it leads to and the rest.
WITH RECURSIVE
-- include: _dump_graph
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
nodes AS (SELECT node FROM records UNION SELECT dst FROM edges),
reach(a, b) AS (SELECT node, node FROM nodes UNION SELECT a, dst FROM reach JOIN links ON src = b),
mutual AS (SELECT x.a AS node, count(*) AS size, min(x.b) AS least FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a GROUP BY x.a),
chosen AS (SELECT least FROM mutual ORDER BY size DESC, least LIMIT 1),
core AS (SELECT node FROM mutual WHERE least = (SELECT least FROM chosen)),
joined(node) AS (
  SELECT node FROM core
  UNION
  SELECT CASE WHEN src = node THEN dst ELSE src END FROM joined JOIN links ON src = node OR dst = node
)
SELECT node, CASE
    WHEN node IN (SELECT node FROM core) THEN 'core'
    WHEN node IN (SELECT a FROM reach WHERE b = (SELECT least FROM chosen)) THEN 'in'
    WHEN node IN (SELECT b FROM reach WHERE a = (SELECT least FROM chosen)) THEN 'out'
    WHEN node IN (SELECT node FROM joined) THEN 'attached'
    ELSE 'separate' END AS region
FROM nodes
