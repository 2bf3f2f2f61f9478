-- The share of each link occurrence in the initial state.
WITH
-- include: _dump_graph
result AS (
  SELECT node AS src, unnest(links) AS dst, len(links)::INTEGER AS out_degree, rank / len(links) AS share
  FROM state0 WHERE len(links) > 0
)
SELECT * FROM result
