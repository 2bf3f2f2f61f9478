-- Ranks after the first step whose largest change is below 1e-6 (at most 100 steps), with that step count.
WITH RECURSIVE
-- include: _dump_graph
deg AS (SELECT src, count(*)::DOUBLE AS d FROM edges GROUP BY src),
ranks(step, node, rank, change) AS (
  SELECT 0, node, rank, 1e300::DOUBLE FROM state0
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM ranks),
    sh AS (
      SELECT e.dst AS node, sum(cur.rank / deg.d) AS s
      FROM cur JOIN edges e ON e.src = cur.node JOIN deg ON deg.src = cur.node
      GROUP BY e.dst
    ),
    allnodes AS (SELECT node FROM cur UNION SELECT node FROM sh),
    nxt AS (
      SELECT a.node, (1 - $DAMPING::DOUBLE) + $DAMPING::DOUBLE * coalesce(sh.s, 0) AS rank
      FROM allnodes a LEFT JOIN sh USING (node)
    )
    SELECT (SELECT max(step) FROM cur) + 1, nxt.node, nxt.rank, abs(nxt.rank - coalesce(cur.rank, nxt.rank))
    FROM nxt LEFT JOIN cur USING (node)
    WHERE (SELECT max(step) FROM cur) < 100 AND (SELECT max(change) FROM cur) >= 1e-6
  )
),
result AS (
  SELECT node, rank, step::INTEGER AS steps FROM ranks WHERE step = (SELECT max(step) FROM ranks)
)
SELECT * FROM result
