-- Pages with more than 250 distinct link targets, and the buckets of 250 targets they need.
WITH
-- include: _dump_graph
result AS (
  SELECT src AS node, count(*)::BIGINT AS out_degree, count(DISTINCT dst)::BIGINT AS distinct_targets,
         ceil(count(DISTINCT dst) / 250.0)::BIGINT AS buckets
  FROM edges GROUP BY src HAVING count(DISTINCT dst) > 250
)
SELECT * FROM result
