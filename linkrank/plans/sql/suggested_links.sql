-- Pages of the article dump that a page names without linking to them.
WITH lines AS (
  SELECT line_id, coalesce(first(value), '') AS value FROM article_dump WHERE dump_name = 'marwiki-20261201' GROUP BY line_id
),
titled AS (
  SELECT line_id, regexp_extract(value, '<title>([^\n\r\x{85}\x{2028}\x{2029}]*?)</title>', 1) AS node, value,
         regexp_extract_all(value, '\[\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]\]') AS links
  FROM lines WHERE regexp_matches(value, '<title>[^\n\r\x{85}\x{2028}\x{2029}]*?</title>')
),
titles AS (
  SELECT node, words FROM (SELECT DISTINCT node, regexp_extract_all(lower(node), '[\p{L}\p{M}\p{Nd}]+') AS words FROM titled) WHERE len(words) > 0
),
parts AS (
  SELECT line_id, node, part, regexp_extract_all(lower(pieces[part]), '[\p{L}\p{M}\p{Nd}]+') AS words FROM (
    SELECT line_id, node, pieces, unnest(range(1, len(pieces) + 1)) AS part FROM (
      SELECT line_id, node, string_split(regexp_replace(regexp_replace(value, '\[\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]\]', chr(1), 'g'), '<[^>]*>', chr(1), 'g'), chr(1)) AS pieces FROM titled))
),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS first FROM parts),
found AS (
  SELECT p.line_id, p.node, p.part, p.first, p.first + t.width AS after, t.words
  FROM places p JOIN (SELECT DISTINCT words, words[1] AS head, len(words) AS width FROM titles) t ON p.words[p.first] = t.head
  WHERE p.words[p.first : p.first + t.width - 1] = t.words
),
whole AS (
  SELECT * FROM found f WHERE NOT EXISTS (
    SELECT 1 FROM found g WHERE g.line_id = f.line_id AND g.part = f.part AND g.first <= f.first AND g.after >= f.after AND g.after - g.first > f.after - f.first)
),
known AS (
  SELECT node, words FROM titles
  UNION
  SELECT node, regexp_extract_all(lower(regexp_extract(replace(replace(link, '[[', ''), ']]', ''), '^[^|#]*')), '[\p{L}\p{M}\p{Nd}]+')
  FROM (SELECT node, unnest(links) AS link FROM titled)
)
SELECT w.node, t.node AS suggested, count(*)::BIGINT AS mentions
FROM whole w JOIN titles t ON t.words = w.words
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.node = w.node AND k.words = w.words)
GROUP BY w.node, t.node
