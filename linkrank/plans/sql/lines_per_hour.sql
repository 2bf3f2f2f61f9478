-- Distinct lines and titled lines per dump and UTC hour of load time.
WITH lines AS (
  SELECT line_id, first(dump_name) AS dump_name, first(loaded_at) AS loaded_at, first(value) AS value
  FROM wiki_dump GROUP BY line_id
)
SELECT dump_name, time_bucket(INTERVAL 1 HOUR, timezone('UTC', loaded_at)) AS window_start,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_matches(coalesce(value, ''), '<title>[^\n\r\x{85}\x{2028}\x{2029}]*?</title>'))::BIGINT AS titled_lines
FROM lines WHERE loaded_at IS NOT NULL GROUP BY ALL
