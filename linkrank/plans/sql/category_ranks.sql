-- Per category link target: member pages and the sum and maximum of their ranks after $STEPS steps.
WITH RECURSIVE
-- include: _dump_graph
-- include: _rank_steps
members AS (SELECT DISTINCT src, dst AS category FROM edges WHERE starts_with(dst, 'Category:')),
result AS (
  SELECT category, count(*)::BIGINT AS member_pages, sum(f.rank) AS rank_sum, max(f.rank) AS rank_max
  FROM members m JOIN final f ON f.node = m.src GROUP BY category
)
SELECT * FROM result
