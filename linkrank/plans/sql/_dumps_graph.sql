-- Every dump, parsed separately: the per-dump form of _dump_graph.
lines AS (
  SELECT dump_name, line_id, coalesce(first(value), '') AS value FROM wiki_dump GROUP BY dump_name, line_id
),
parsed AS (
  SELECT dump_name, line_id,
    regexp_extract_all(value, '<title>([^\n\r\x{85}\x{2028}\x{2029}]*?)</title>', 1) AS titles,
    list_filter(
      list_transform(regexp_extract_all(value, '\[\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]\]'),
                     lambda x: replace(replace(x, '[[', ''), ']]', '')),
      lambda x: x <> '') AS links
  FROM lines
),
records AS (SELECT dump_name, line_id, titles[1] AS node, links FROM parsed WHERE len(titles) > 0),
edges AS (SELECT dump_name, node AS src, unnest(links) AS dst FROM records),
names AS (SELECT DISTINCT dump_name, unnest(list_concat(titles, links)) AS node FROM parsed),
n AS (SELECT dump_name, count(*)::BIGINT AS n_nodes FROM names GROUP BY dump_name),
adjacency AS (SELECT dump_name, node, list_sort(flatten(list(links))) AS links FROM records GROUP BY dump_name, node),
state0 AS (SELECT a.dump_name, a.node, 1.0::DOUBLE / n.n_nodes AS rank FROM adjacency a JOIN n USING (dump_name)),
deg AS (SELECT dump_name, src, count(*)::DOUBLE AS d FROM edges GROUP BY dump_name, src),
