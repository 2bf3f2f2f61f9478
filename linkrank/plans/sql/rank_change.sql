-- Ranks of the old and new dump side by side, with the change.
WITH RECURSIVE
-- include: _dumps_graph
-- include: _dumps_rank_steps
a AS (SELECT node, rank FROM final WHERE dump_name = 'selwiki-20261101'),
b AS (SELECT node, rank FROM final WHERE dump_name = 'selwiki-20261201'),
result AS (
  SELECT coalesce(a.node, b.node) AS node, a.rank AS rank_old, b.rank AS rank_new, b.rank - a.rank AS change
  FROM a FULL OUTER JOIN b ON a.node = b.node
)
SELECT * FROM result
