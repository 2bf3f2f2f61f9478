-- Stopped runs finished from their last complete saved state.
WITH RECURSIVE
saved AS (SELECT DISTINCT c.run_id, c.node, c.rank, c.links FROM rank_checkpoints c
          JOIN rank_runs r ON r.run_id = c.run_id AND c.step = r.last_complete_step
          WHERE r.status = 'stopped'),
state AS (SELECT run_id, node, first(rank) AS rank, first(links) AS links FROM saved GROUP BY run_id, node),
-- include: _resume_steps
done AS (SELECT 1)
SELECT result.* FROM result JOIN runs USING (run_id) WHERE top_k IS NULL OR position <= top_k
