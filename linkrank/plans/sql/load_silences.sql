-- Stretches of six hours or more in which no line of a dump was loaded.
WITH loads AS (SELECT DISTINCT dump_name, loaded_at FROM wiki_dump WHERE loaded_at IS NOT NULL),
gaps AS (
  SELECT dump_name, loaded_at AS silent_from, lead(loaded_at) OVER (PARTITION BY dump_name ORDER BY loaded_at) AS silent_until
  FROM loads
)
SELECT * FROM gaps
WHERE coalesce(silent_until, (SELECT max(loaded_at) FROM loads)) - silent_from >= INTERVAL 6 HOUR
