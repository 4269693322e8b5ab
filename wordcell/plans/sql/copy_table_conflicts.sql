-- Source cells whose newest value will not be newest in the target after a copy.
WITH s AS (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM student_cells
  ) WHERE rn = 1), t AS (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM cstudent_cells
  ) WHERE rn = 1)
SELECT s.row_key, s.family, s.qualifier, s.ts AS source_ts, s.value AS source_value, t.ts AS target_ts, t.value AS target_value,
  CASE WHEN t.ts > s.ts THEN 'target_newer' ELSE 'same_ts_replaced' END AS kind
FROM s JOIN t USING (row_key, family, qualifier)
WHERE t.ts > s.ts OR (t.ts = s.ts AND t.value <> s.value)
