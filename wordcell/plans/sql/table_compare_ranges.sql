-- Cells of student whose newest value changes when the last day's cells of cstudent are added.
WITH recent AS (SELECT * FROM cstudent_cells WHERE ts > (SELECT max(ts) FROM cstudent_cells) - 86400000), l AS (
  SELECT row_key, family, qualifier, ts, value FROM student_cells
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1
), r AS (
  SELECT row_key, family, qualifier, ts, value
  FROM (SELECT *, 0 AS side FROM student_cells UNION ALL BY NAME SELECT *, 1 AS side FROM recent)
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, side DESC, value DESC) = 1
)
SELECT r.row_key, r.family, r.qualifier, l.ts AS left_ts, l.value AS left_value, r.ts AS right_ts, r.value AS right_value,
  CASE WHEN l.value IS NULL THEN 'right_only' ELSE 'changed' END AS status
FROM r LEFT JOIN l ON l.row_key = r.row_key AND l.family = r.family AND l.qualifier = r.qualifier
WHERE l.value IS DISTINCT FROM r.value
