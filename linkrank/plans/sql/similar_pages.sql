-- Pairs of pages with at least three common link targets that make up half of all their targets.
WITH
-- include: _dump_graph
links AS (SELECT DISTINCT src, dst FROM edges),
sizes AS (SELECT src, count(*) AS n FROM links GROUP BY src),
common AS (SELECT a.src AS a, b.src AS b, count(*)::BIGINT AS n FROM links a JOIN links b ON a.dst = b.dst AND a.src < b.src GROUP BY ALL)
SELECT c.a AS node_a, c.b AS node_b, c.n AS common_targets, c.n::DOUBLE / (x.n + y.n - c.n) AS similarity
FROM common c JOIN sizes x ON x.src = c.a JOIN sizes y ON y.src = c.b
WHERE c.n >= 3 AND c.n::DOUBLE / (x.n + y.n - c.n) >= 0.5
