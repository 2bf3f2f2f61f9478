-- Lines of every dump without a title, with a reason and their link count.
WITH lines AS (
  SELECT line_id, first(dump_name) AS dump_name, first(file_name) AS file_name, first(line_no) AS line_no,
         first(value) AS value
  FROM wiki_dump GROUP BY line_id
),
result AS (
  SELECT line_id, dump_name, file_name, line_no,
    CASE WHEN value IS NULL THEN 'null'
         WHEN regexp_full_match(value, '[\x00-\x20]*') THEN 'blank'
         WHEN regexp_matches(value, '(?i)<title') THEN 'title_variant'
         ELSE 'no_title' END AS reason,
    len(list_filter(
      list_transform(regexp_extract_all(coalesce(value, ''), '\[\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]\]'),
                     lambda x: replace(replace(x, '[[', ''), ']]', '')),
      lambda x: x <> ''))::INTEGER AS links
  FROM lines
  WHERE value IS NULL OR NOT regexp_matches(value, '<title>[^\n\r\x{85}\x{2028}\x{2029}]*?</title>')
)
SELECT * FROM result
