-- Edge targets that are not the first title of any line.
WITH
-- include: _dump_graph
result AS (
  SELECT dst AS node, count(*)::BIGINT AS in_links, count(DISTINCT src)::BIGINT AS linking_pages
  FROM edges WHERE dst NOT IN (SELECT node FROM records) GROUP BY dst
)
SELECT * FROM result
