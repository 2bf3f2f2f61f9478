-- The first 100 nodes of every dump's ranking after $STEPS steps.
WITH RECURSIVE
-- include: _dumps_graph
-- include: _dumps_rank_steps
result AS (
  SELECT dump_name, row_number() OVER (PARTITION BY dump_name ORDER BY rank DESC, node ASC)::BIGINT AS position,
         node, rank
  FROM final
)
SELECT * FROM result WHERE position <= 100
