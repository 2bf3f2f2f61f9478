-- Lines of every dump joined into pages: a line with '<title' in any case starts one.
WITH lines AS (
  SELECT line_id, first(dump_name) AS dump_name, first(file_name) AS file_name, first(line_no) AS line_no,
         coalesce(first(value), '') AS value
  FROM wiki_dump GROUP BY line_id
),
numbered AS (
  SELECT *, sum(CASE WHEN regexp_matches(value, '(?i)<title') THEN 1 ELSE 0 END)
    OVER (PARTITION BY dump_name, file_name ORDER BY line_no, line_id ROWS UNBOUNDED PRECEDING) AS page
  FROM lines
),
pages AS (
  SELECT first(line_id ORDER BY line_no, line_id) AS line_id, dump_name, file_name, min(line_no) AS line_no,
         count(*)::BIGINT AS lines, string_agg(value, ' ' ORDER BY line_no, line_id) AS value
  FROM numbered WHERE page > 0 GROUP BY dump_name, file_name, page
)
SELECT * FROM pages WHERE regexp_matches(value, '<title>[^\n\r\x{85}\x{2028}\x{2029}]*?</title>')
