-- Page records of every titled line of every dump.
WITH
-- include: _dumps_graph
result AS (SELECT line_id, dump_name, node, links FROM records)
SELECT * FROM result
