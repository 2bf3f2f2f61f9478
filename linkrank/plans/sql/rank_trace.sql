-- Every node's rank after each step 0..$STEPS.
WITH RECURSIVE
-- include: _dump_graph
-- include: _rank_steps
result AS (SELECT step::INTEGER AS step, node, rank FROM ranks)
SELECT * FROM result
