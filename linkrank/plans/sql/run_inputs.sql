-- How many lines of its dump each logged run could see when it started.
WITH lines AS (SELECT DISTINCT line_id, dump_name, loaded_at FROM wiki_dump WHERE loaded_at IS NOT NULL)
SELECT r.log_id, r.dump_name, r.started_at,
       max(l.loaded_at) FILTER (l.loaded_at <= r.started_at) AS last_loaded_at,
       count(*) FILTER (l.loaded_at <= r.started_at)::BIGINT AS lines_seen,
       count(*) FILTER (l.loaded_at > r.started_at)::BIGINT AS lines_missed
FROM (SELECT DISTINCT * FROM rank_run_log) r LEFT JOIN lines l USING (dump_name)
GROUP BY r.log_id, r.dump_name, r.started_at
