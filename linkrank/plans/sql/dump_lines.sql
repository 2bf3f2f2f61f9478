-- The lines of one dump, once per line_id, null value as ''.
SELECT line_id, first(file_name) AS file_name, first(line_no) AS line_no, coalesce(first(value), '') AS value
FROM wiki_dump WHERE dump_name = '$DUMP' GROUP BY line_id
