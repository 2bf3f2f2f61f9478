-- The 100 names with most in-links.
WITH
-- include: _dump_graph
result AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, dst ASC)::BIGINT AS position, dst AS node,
         count(*)::BIGINT AS in_links, count(DISTINCT src)::BIGINT AS linking_pages
  FROM edges GROUP BY dst
)
SELECT * FROM result WHERE position <= 100
