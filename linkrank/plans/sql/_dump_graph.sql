-- One dump, parsed: lines once per line_id (null as ''), every line's titles and
-- links (Java's '.' stops at \n \r U+0085 U+2028 U+2029), page records, edges,
-- the distinct names and N, the adjacency and the initial state.
lines AS (
  SELECT line_id, coalesce(first(value), '') AS value
  FROM wiki_dump WHERE dump_name = '$DUMP' GROUP BY line_id
),
parsed AS (
  SELECT line_id,
    regexp_extract_all(value, '<title>([^\n\r\x{85}\x{2028}\x{2029}]*?)</title>', 1) AS titles,
    list_filter(
      list_transform(regexp_extract_all(value, '\[\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]\]'),
                     lambda x: replace(replace(x, '[[', ''), ']]', '')),
      lambda x: x <> '') AS links
  FROM lines
),
records AS (SELECT line_id, titles[1] AS node, links FROM parsed WHERE len(titles) > 0),
edges AS (SELECT node AS src, unnest(links) AS dst FROM records),
names AS (SELECT DISTINCT unnest(list_concat(titles, links)) AS node FROM parsed),
n AS (SELECT count(*)::BIGINT AS n_nodes FROM names),
adjacency AS (SELECT node, list_sort(flatten(list(links))) AS links FROM records GROUP BY node),
state0 AS (SELECT a.node, 1.0::DOUBLE / n.n_nodes AS rank, a.links FROM adjacency a, n WHERE n.n_nodes > 0),
