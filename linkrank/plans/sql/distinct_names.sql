-- Every distinct title and link of all lines.
WITH
-- include: _dump_graph
result AS (SELECT node FROM names)
SELECT * FROM result
