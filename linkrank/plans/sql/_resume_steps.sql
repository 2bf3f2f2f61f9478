-- Remaining steps of stopped runs from a typed state (state: run_id, node, rank, links).
runs AS (
  SELECT run_id, last_complete_step AS s, damping, greatest(iterations - last_complete_step, 0) AS remaining, top_k
  FROM rank_runs WHERE status = 'stopped' AND last_complete_step IS NOT NULL
),
redges AS (SELECT run_id, node AS src, unnest(links) AS dst FROM state),
rdeg AS (SELECT run_id, src, count(*)::DOUBLE AS d FROM redges GROUP BY ALL),
ranks(step, run_id, node, rank) AS (
  SELECT 0, run_id, node, rank FROM state
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT ranks.* FROM ranks JOIN runs USING (run_id) WHERE ranks.step < runs.remaining),
    sh AS (
      SELECT cur.run_id, e.dst AS node, sum(cur.rank / rdeg.d) AS s
      FROM cur JOIN redges e ON e.run_id = cur.run_id AND e.src = cur.node
      JOIN rdeg ON rdeg.run_id = cur.run_id AND rdeg.src = cur.node
      GROUP BY cur.run_id, e.dst
    ),
    allnodes AS (SELECT run_id, node FROM cur UNION SELECT run_id, node FROM sh)
    SELECT (SELECT max(step) FROM cur) + 1, a.run_id, a.node,
           (1 - r.damping) + r.damping * coalesce(sh.s, 0)
    FROM allnodes a LEFT JOIN sh USING (run_id, node) JOIN runs r USING (run_id)
  )
),
final AS (SELECT ranks.run_id, node, rank FROM ranks JOIN runs USING (run_id) WHERE step = remaining),
result AS (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY rank DESC, node ASC)::BIGINT AS position, node, rank
  FROM final
),
