-- Every dump ranked on its own lines after $STEPS steps.
WITH RECURSIVE
-- include: _dumps_graph
-- include: _dumps_rank_steps
result AS (SELECT dump_name, node, rank FROM final)
SELECT * FROM result
