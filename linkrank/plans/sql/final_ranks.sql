-- Every ranked node with its rank after $STEPS steps.
WITH RECURSIVE
-- include: _dump_graph
-- include: _rank_steps
result AS (SELECT node, rank FROM final)
SELECT * FROM result
