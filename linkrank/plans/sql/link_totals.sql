-- Links, linking pages and targets by dump, namespace and load day, with every subtotal.
WITH
-- include: _dumps_graph
placed AS (SELECT line_id, first(loaded_at) AS loaded_at FROM wiki_dump GROUP BY line_id),
links AS (
  SELECT dump_name, CASE WHEN contains(dst, ':') THEN split_part(dst, ':', 1) END AS namespace,
         (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day, src, dst
  FROM (SELECT r.dump_name, r.line_id, r.node AS src, unnest(r.links) AS dst FROM records r) e JOIN placed USING (line_id)
)
SELECT dump_name, namespace, load_day, grouping(dump_name) = 1 AS all_dumps, grouping(namespace) = 1 AS all_namespaces,
       grouping(load_day) = 1 AS all_days, count(*)::BIGINT AS links, count(DISTINCT src)::BIGINT AS pages, count(DISTINCT dst)::BIGINT AS targets
FROM links GROUP BY CUBE (dump_name, namespace, load_day) HAVING count(*) > 0
