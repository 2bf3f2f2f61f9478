-- Ranks that flow only from the pages of the largest category.
WITH RECURSIVE
-- include: _dump_graph
topic AS (
  SELECT dst FROM edges WHERE starts_with(dst, 'Category:') GROUP BY dst ORDER BY count(DISTINCT src) DESC, dst LIMIT 1
),
members AS (SELECT DISTINCT src AS node FROM edges WHERE dst IN (SELECT dst FROM topic)),
nodes AS (
  SELECT v.node, v.node IN (SELECT node FROM members) AS member FROM (SELECT node FROM records UNION SELECT dst FROM edges) v
),
weights AS (SELECT src, dst, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY src) AS w FROM edges GROUP BY src, dst),
topic_ranks(step, node, member, rank) AS (
  SELECT 0, node, member, CASE WHEN member THEN 1.0::DOUBLE / (SELECT n_nodes FROM n) ELSE 0.0::DOUBLE END FROM nodes
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM topic_ranks),
    given AS (SELECT w.dst AS node, sum(cur.rank * w.w) AS s FROM cur JOIN weights w ON w.src = cur.node GROUP BY w.dst)
    SELECT cur.step + 1, cur.node, cur.member,
           CASE WHEN cur.member THEN 1 - $DAMPING::DOUBLE ELSE 0 END + $DAMPING::DOUBLE * coalesce(given.s, 0)
    FROM cur LEFT JOIN given USING (node) WHERE cur.step < $STEPS
  )
)
SELECT node, member, rank FROM topic_ranks WHERE step = $STEPS
