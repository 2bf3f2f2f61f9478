-- Pages with at least one link to themselves.
WITH
-- include: _dump_graph
result AS (
  SELECT src AS node, count(*) FILTER (WHERE src = dst)::BIGINT AS self_links, count(*)::BIGINT AS out_degree
  FROM edges GROUP BY src HAVING count(*) FILTER (WHERE src = dst) > 0
)
SELECT * FROM result
