-- What each run's saved state holds and whether it can resume.
WITH c AS (SELECT run_id, step, node, count(*) AS copies FROM rank_checkpoints GROUP BY ALL),
result AS (
  SELECT c.run_id, any_value(r.last_complete_step)::INTEGER AS last_complete_step,
         count(*) FILTER (WHERE c.step = r.last_complete_step)::BIGINT AS nodes_at_last,
         (sum(c.copies) - count(*))::BIGINT AS duplicate_rows,
         coalesce(sum(c.copies) FILTER (WHERE c.step IS DISTINCT FROM r.last_complete_step), 0)::BIGINT AS ignored_rows
  FROM c LEFT JOIN rank_runs r USING (run_id) GROUP BY c.run_id
)
SELECT *, last_complete_step IS NOT NULL AND nodes_at_last > 0 AS resumable FROM result
