-- The 100 pages with most out-links.
WITH
-- include: _dump_graph
pages AS (SELECT DISTINCT node FROM records),
deg AS (SELECT src AS node, count(*) AS out_degree, count(DISTINCT dst) AS distinct_targets FROM edges GROUP BY src),
result AS (
  SELECT row_number() OVER (ORDER BY coalesce(out_degree, 0) DESC, node ASC)::BIGINT AS position, node,
         coalesce(out_degree, 0)::BIGINT AS out_degree, coalesce(distinct_targets, 0)::BIGINT AS distinct_targets
  FROM pages LEFT JOIN deg USING (node)
)
SELECT * FROM result WHERE position <= 100
