-- The typed state after $STEPS steps: rank and links of every node.
WITH RECURSIVE
-- include: _dump_graph
-- include: _rank_steps
result AS (
  SELECT f.node, f.rank, coalesce(a.links, []::VARCHAR[]) AS links
  FROM final f LEFT JOIN adjacency a USING (node)
)
SELECT * FROM result
