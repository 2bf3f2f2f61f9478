-- The ranking after $STEPS steps: position (rank descending, node ascending), node, rank.
WITH RECURSIVE
-- include: _dump_graph
-- include: _rank_steps
result AS (
  SELECT row_number() OVER (ORDER BY rank DESC, node ASC)::BIGINT AS position, node, rank FROM final
)
SELECT * FROM result
