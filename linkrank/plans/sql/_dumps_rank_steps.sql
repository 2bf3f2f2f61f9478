-- Ranks of every dump after each step 0..$STEPS (needs _dumps_graph).
ranks(step, dump_name, node, rank) AS (
  SELECT 0, dump_name, node, rank FROM state0
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM ranks),
    sh AS (
      SELECT e.dump_name, e.dst AS node, sum(cur.rank / deg.d) AS s
      FROM cur JOIN edges e ON e.dump_name = cur.dump_name AND e.src = cur.node
      JOIN deg ON deg.dump_name = cur.dump_name AND deg.src = cur.node
      GROUP BY e.dump_name, e.dst
    ),
    allnodes AS (SELECT dump_name, node FROM cur UNION SELECT dump_name, node FROM sh)
    SELECT (SELECT max(step) FROM cur) + 1, a.dump_name, a.node,
           (1 - $DAMPING::DOUBLE) + $DAMPING::DOUBLE * coalesce(sh.s, 0)
    FROM allnodes a LEFT JOIN sh USING (dump_name, node)
    WHERE (SELECT max(step) FROM cur) < $STEPS
  )
),
final AS (SELECT dump_name, node, rank FROM ranks WHERE step = $STEPS),
