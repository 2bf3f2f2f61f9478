-- Page records: first title and cleaned links of every titled line.
WITH
-- include: _dump_graph
result AS (SELECT line_id, node, links FROM records)
SELECT * FROM result
