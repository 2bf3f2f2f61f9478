-- Legacy state lines that decode, as typed rows.
WITH
-- include: _legacy_decoded
result AS (SELECT * FROM decoded)
SELECT * FROM result
