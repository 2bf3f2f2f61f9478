-- Every link occurrence of titled lines as an edge.
WITH
-- include: _dump_graph
result AS (SELECT src, dst FROM edges)
SELECT * FROM result
