-- Ranks after each step 0..$STEPS from state0 and edges (needs _dump_graph).
deg AS (SELECT src, count(*)::DOUBLE AS d FROM edges GROUP BY src),
ranks(step, node, rank) AS (
  SELECT 0, node, rank FROM state0
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM ranks),
    sh AS (
      SELECT e.dst AS node, sum(cur.rank / deg.d) AS s
      FROM cur JOIN edges e ON e.src = cur.node JOIN deg ON deg.src = cur.node
      GROUP BY e.dst
    ),
    allnodes AS (SELECT node FROM cur UNION SELECT node FROM sh)
    SELECT (SELECT max(step) FROM cur) + 1, a.node,
           (1 - $DAMPING::DOUBLE) + $DAMPING::DOUBLE * coalesce(sh.s, 0)
    FROM allnodes a LEFT JOIN sh USING (node)
    WHERE (SELECT max(step) FROM cur) < $STEPS
  )
),
final AS (SELECT node, rank FROM ranks WHERE step = $STEPS),
