-- line_id values delivered more than once, and whether the copies agree.
SELECT line_id, count(*)::BIGINT AS copies,
       count(DISTINCT (dump_name, file_name, line_no, loaded_at, value)) = 1 AS identical
FROM wiki_dump GROUP BY line_id HAVING count(*) >= 2
