-- The lines of the ranking file after $STEPS steps: line number, node, rank.
WITH RECURSIVE
-- include: _dump_graph
-- include: _rank_steps
result AS (
  SELECT row_number() OVER (ORDER BY rank DESC, node ASC)::BIGINT AS line_no, node, rank FROM final
)
SELECT * FROM result
