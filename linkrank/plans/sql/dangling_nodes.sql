-- Nodes of V without out-links, whether titled, and their in-links.
WITH
-- include: _dump_graph
v AS (SELECT node FROM records UNION SELECT dst FROM edges),
result AS (
  SELECT v.node, v.node IN (SELECT node FROM records) AS titled,
         (SELECT count(*) FROM edges e WHERE e.dst = v.node)::BIGINT AS in_links
  FROM v WHERE v.node NOT IN (SELECT src FROM edges)
)
SELECT * FROM result
