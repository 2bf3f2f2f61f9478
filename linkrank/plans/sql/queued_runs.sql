-- Every queued run ranked on its dump with its damping, step count and row limit.
WITH RECURSIVE
-- include: _dumps_graph
runs AS (SELECT run_id, dump_name, damping, iterations, top_k FROM rank_runs WHERE status = 'queued'),
ranks(step, run_id, node, rank) AS (
  SELECT 0, r.run_id, s.node, s.rank FROM state0 s JOIN runs r USING (dump_name)
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT ranks.*, runs.dump_name, runs.damping FROM ranks JOIN runs USING (run_id)
                 WHERE ranks.step < runs.iterations),
    sh AS (
      SELECT cur.run_id, e.dst AS node, sum(cur.rank / deg.d) AS s
      FROM cur JOIN edges e ON e.dump_name = cur.dump_name AND e.src = cur.node
      JOIN deg ON deg.dump_name = cur.dump_name AND deg.src = cur.node
      GROUP BY cur.run_id, e.dst
    ),
    allnodes AS (SELECT run_id, node FROM cur UNION SELECT run_id, node FROM sh)
    SELECT (SELECT max(step) FROM cur) + 1, a.run_id, a.node,
           (1 - r.damping) + r.damping * coalesce(sh.s, 0)
    FROM allnodes a LEFT JOIN sh USING (run_id, node) JOIN runs r USING (run_id)
  )
),
final AS (SELECT ranks.run_id, node, rank FROM ranks JOIN runs USING (run_id) WHERE step = iterations),
result AS (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY rank DESC, node ASC)::BIGINT AS position, node, rank
  FROM final
)
SELECT result.* FROM result JOIN runs USING (run_id) WHERE top_k IS NULL OR position <= top_k
