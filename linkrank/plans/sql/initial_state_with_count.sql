-- The stored initial state: each titled page with rank 1/N, its links and N.
WITH
-- include: _dump_graph
result AS (SELECT s.node, s.rank, s.links, n.n_nodes FROM state0 s, n)
SELECT * FROM result
