-- The exact number of distinct names N.
WITH
-- include: _dump_graph
result AS (SELECT n_nodes FROM n)
SELECT * FROM result
