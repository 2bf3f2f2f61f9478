-- Legacy state lines that decode, as typed rows.
legacy AS (SELECT DISTINCT run_id, step, file_name, line_no, value FROM legacy_state_lines),
checked AS (
  SELECT *,
    len(value) - len(replace(value, '#&#&SEP#&#&', '')) = len('#&#&SEP#&#&') AS one_sep,
    len(value) - len(replace(value, '#&#&RSEP#&#&', '')) = len('#&#&RSEP#&#&') AS one_rsep,
    strpos(value, '#&#&RSEP#&#&') > strpos(value, '#&#&SEP#&#&') AS ordered,
    trim(split_part(split_part(value, '#&#&SEP#&#&', 2), '#&#&RSEP#&#&', 1)) AS rank_text
  FROM legacy
),
decoded AS (
  SELECT run_id, step, file_name, line_no,
         split_part(value, '#&#&SEP#&#&', 1) AS node,
         rank_text::DOUBLE AS rank,
         list_filter(string_split(split_part(value, '#&#&RSEP#&#&', 2), '###&&&&&&###'), lambda x: x <> '') AS links
  FROM checked
  WHERE one_sep AND one_rsep AND ordered
    AND regexp_full_match(rank_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
