-- What each page gave its link targets in the last of ten steps, in the old and the new dump.
-- Ranks are those after $STEPS steps, nine for the last of ten.
WITH RECURSIVE
-- include: _dumps_graph
-- include: _dumps_rank_steps
given AS (
  SELECT e.dump_name, e.dst AS node, e.src AS source, $DAMPING::DOUBLE * any_value(f.rank) * count(*) / any_value(deg.d) AS amount
  FROM edges e
  JOIN final f ON f.dump_name = e.dump_name AND f.node = e.src
  JOIN deg ON deg.dump_name = e.dump_name AND deg.src = e.src
  WHERE e.dump_name IN ('selwiki-20261101', 'selwiki-20261201')
  GROUP BY e.dump_name, e.dst, e.src
),
result AS (
  SELECT node, source,
    coalesce(sum(amount) FILTER (dump_name = 'selwiki-20261101'), 0) AS given_old,
    coalesce(sum(amount) FILTER (dump_name = 'selwiki-20261201'), 0) AS given_new
  FROM given GROUP BY node, source
)
SELECT * FROM result
