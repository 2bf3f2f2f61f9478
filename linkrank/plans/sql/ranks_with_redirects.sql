-- Ranks of real pages: cleaned names, links to a redirect passed on to the page it stands for.
WITH RECURSIVE
-- include: _dump_graph
cleaned AS (
  SELECT r.line_id, trim(regexp_extract(r.node, '^[^|#]*'), ' ') AS node,
         list_filter(list_transform(r.links, lambda x: trim(regexp_extract(x, '^[^|#]*'), ' ')), lambda x: x <> '') AS links,
         regexp_matches(l.value, '<text>(?i:#redirect)') AS redirects
  FROM records r JOIN lines l USING (line_id)
),
pages AS (
  SELECT CASE WHEN len(upper(node[1])) = 1 THEN upper(node[1]) || node[2:] ELSE node END AS node,
         list_transform(links, lambda x: CASE WHEN len(upper(x[1])) = 1 THEN upper(x[1]) || x[2:] ELSE x END) AS links, redirects
  FROM cleaned
),
redirect AS (SELECT node, min(links[1]) AS target FROM pages WHERE redirects AND len(links) > 0 GROUP BY node),
followed(node, target, hops) AS (
  SELECT node, target, 1 FROM redirect
  UNION ALL
  SELECT f.node, r.target, hops + 1 FROM followed f JOIN redirect r ON r.node = f.target WHERE hops < 1000
),
stands_for AS (SELECT node, target FROM followed WHERE target NOT IN (SELECT node FROM redirect)),
named AS (SELECT node AS src, unnest(links) AS dst FROM pages WHERE node NOT IN (SELECT node FROM redirect)),
real_edges AS (
  SELECT src, coalesce(s.target, n.dst) AS dst FROM named n LEFT JOIN stands_for s ON s.node = n.dst
  WHERE s.target IS NOT NULL OR n.dst NOT IN (SELECT node FROM redirect)
),
real_nodes AS (
  SELECT node FROM pages WHERE node NOT IN (SELECT node FROM redirect) UNION SELECT dst FROM real_edges
),
weights AS (SELECT src, dst, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY src) AS w FROM real_edges GROUP BY src, dst),
real_ranks(step, node, rank) AS (
  SELECT 0, node, 1.0::DOUBLE / (SELECT count(*) FROM real_nodes) FROM real_nodes
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM real_ranks),
    given AS (SELECT w.dst AS node, sum(cur.rank * w.w) AS s FROM cur JOIN weights w ON w.src = cur.node GROUP BY w.dst)
    SELECT cur.step + 1, cur.node, (1 - $DAMPING::DOUBLE) + $DAMPING::DOUBLE * coalesce(given.s, 0)
    FROM cur LEFT JOIN given USING (node) WHERE cur.step < $STEPS
  )
)
SELECT r.node, r.rank, (SELECT count(*) FROM real_edges e WHERE e.dst = r.node)::BIGINT AS in_links
FROM real_ranks r WHERE step = $STEPS
