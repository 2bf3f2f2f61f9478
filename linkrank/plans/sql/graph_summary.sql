-- Size and shape of every dump's graph, and its rank sum after $STEPS steps.
WITH RECURSIVE
-- include: _dumps_graph
-- include: _dumps_rank_steps
v AS (SELECT dump_name, node FROM records UNION SELECT dump_name, dst FROM edges),
outdeg AS (SELECT dump_name, src AS node, count(*) AS k FROM edges GROUP BY ALL),
shape AS (
  SELECT v.dump_name, count(*)::BIGINT AS ranked_nodes, count(*) FILTER (WHERE o.k IS NULL)::BIGINT AS no_out_links,
         coalesce(max(o.k), 0)::BIGINT AS max_out_degree
  FROM v LEFT JOIN outdeg o USING (dump_name, node) GROUP BY v.dump_name
),
e AS (
  SELECT dump_name, count(*)::BIGINT AS edges, count(DISTINCT (src, dst))::BIGINT AS distinct_edges,
         count(*) FILTER (WHERE src = dst)::BIGINT AS self_links
  FROM edges GROUP BY dump_name
),
result AS (
  SELECT l.dump_name, l.lines, coalesce(n.n_nodes, 0)::BIGINT AS n_nodes,
         coalesce(t.titled_pages, 0)::BIGINT AS titled_pages, coalesce(s.ranked_nodes, 0)::BIGINT AS ranked_nodes,
         coalesce(e.edges, 0)::BIGINT AS edges, coalesce(e.distinct_edges, 0)::BIGINT AS distinct_edges,
         coalesce(e.self_links, 0)::BIGINT AS self_links, coalesce(s.no_out_links, 0)::BIGINT AS no_out_links,
         coalesce(s.max_out_degree, 0)::BIGINT AS max_out_degree, coalesce(r.rank_sum, 0.0) AS rank_sum
  FROM (SELECT dump_name, count(DISTINCT line_id)::BIGINT AS lines FROM wiki_dump GROUP BY dump_name) l
  LEFT JOIN n USING (dump_name)
  LEFT JOIN (SELECT dump_name, count(DISTINCT node) AS titled_pages FROM records GROUP BY dump_name) t USING (dump_name)
  LEFT JOIN shape s USING (dump_name)
  LEFT JOIN e USING (dump_name)
  LEFT JOIN (SELECT dump_name, sum(rank) AS rank_sum FROM final GROUP BY dump_name) r USING (dump_name)
)
SELECT * FROM result
