-- Names counted in N that are neither a first title nor an edge target.
WITH
-- include: _dump_graph
second AS (SELECT DISTINCT unnest(titles[2:]) AS node FROM parsed),
untitled AS (SELECT DISTINCT unnest(links) AS node FROM parsed WHERE len(titles) = 0),
result AS (
  SELECT node, node IN (SELECT node FROM second) AS as_second_title,
         node IN (SELECT node FROM untitled) AS in_untitled_line
  FROM names
  WHERE node NOT IN (SELECT node FROM records) AND node NOT IN (SELECT dst FROM edges)
)
SELECT * FROM result
