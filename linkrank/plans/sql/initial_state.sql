-- Each titled page with rank 1/N and its links.
WITH
-- include: _dump_graph
result AS (SELECT node, rank, links FROM state0)
SELECT * FROM result
