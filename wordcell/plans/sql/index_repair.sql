-- The name index over all student cells; entries that an index of the cells before 2024 had keep its time.
WITH entries AS (
  SELECT upto, arg_max(value, (ts, value)) || '\x5F'::BLOB || row_key AS row_key, row_key AS source
  FROM student_cells, (VALUES (1704067200000), (9223372036854775807)) limits(upto)
  WHERE family = 'information' AND qualifier = 'name' AND ts < upto GROUP BY upto, student_cells.row_key
),
built AS (SELECT upto, row_key, max(source) AS value FROM entries GROUP BY ALL)
SELECT n.row_key, 'f' AS family, 'c' AS qualifier,
  CASE WHEN o.row_key IS NULL THEN 1735689600000 ELSE 1704067200000 END::BIGINT AS ts, n.value
FROM (SELECT * FROM built WHERE upto > 1704067200000) n
LEFT JOIN (SELECT * FROM built WHERE upto = 1704067200000) o ON o.row_key = n.row_key AND o.value = n.value
