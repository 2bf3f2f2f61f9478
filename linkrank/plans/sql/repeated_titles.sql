-- Titles that are the first title of two or more lines.
WITH
-- include: _dump_graph
result AS (
  SELECT node, count(*)::BIGINT AS records, count(*) FILTER (WHERE len(links) = 0)::BIGINT AS linkless_records,
         sum(len(links))::BIGINT AS out_degree
  FROM records GROUP BY node HAVING count(*) >= 2
)
SELECT * FROM result
