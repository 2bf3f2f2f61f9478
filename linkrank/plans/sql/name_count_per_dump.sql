-- The exact distinct-name count N of every dump.
WITH
-- include: _dumps_graph
result AS (SELECT dump_name, n_nodes FROM n)
SELECT * FROM result
