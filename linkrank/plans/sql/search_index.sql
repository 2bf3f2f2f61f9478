-- Words of every titled line outside tags, per page, with the page's rank.
WITH RECURSIVE
-- include: _dump_graph
-- include: _rank_steps
words AS (
  SELECT r.node, lower(unnest(regexp_extract_all(regexp_replace(l.value, '<[^>]*>', ' ', 'g'), '[\p{L}\p{M}\p{Nd}]+'))) AS word
  FROM records r JOIN lines l USING (line_id)
),
result AS (
  SELECT word, node, count(*)::BIGINT AS occurrences, any_value(final.rank) AS rank
  FROM words JOIN final USING (node) GROUP BY word, node
)
SELECT * FROM result
