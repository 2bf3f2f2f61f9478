-- The adjacency of every dump.
WITH
-- include: _dumps_graph
result AS (SELECT dump_name, node, links FROM adjacency)
SELECT * FROM result
