-- One row per titled page with all its links (sorted).
WITH
-- include: _dump_graph
result AS (SELECT node, links FROM adjacency)
SELECT * FROM result
