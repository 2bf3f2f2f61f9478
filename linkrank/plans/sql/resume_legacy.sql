-- Runs stopped under the old system finished from their legacy state at the last complete step.
WITH RECURSIVE
-- include: _legacy_decoded
at_last AS (
  SELECT d.* FROM decoded d JOIN rank_runs r ON r.run_id = d.run_id AND d.step = r.last_complete_step
  WHERE r.status = 'stopped'
),
state AS (
  SELECT run_id, node, arg_min(rank, (file_name, line_no)) AS rank, arg_min(links, (file_name, line_no)) AS links
  FROM at_last GROUP BY run_id, node
),
-- include: _resume_steps
done AS (SELECT 1)
SELECT result.* FROM result JOIN runs USING (run_id) WHERE top_k IS NULL OR position <= top_k
