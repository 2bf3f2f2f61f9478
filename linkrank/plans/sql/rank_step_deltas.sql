-- Per step: node count, total rank and largest change of any node (new nodes change by 0).
WITH RECURSIVE
-- include: _dump_graph
-- include: _rank_steps
result AS (
  SELECT a.step::INTEGER AS step, count(*)::BIGINT AS nodes, sum(a.rank) AS total_rank,
         max(coalesce(abs(a.rank - b.rank), 0)) AS max_change
  FROM ranks a LEFT JOIN ranks b ON b.step = a.step - 1 AND b.node = a.node
  WHERE a.step >= 1 GROUP BY a.step
)
SELECT * FROM result
