-- Cell-by-cell differences of the student and cstudent snapshots.
WITH l AS (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM student_cells
  ) WHERE rn = 1), r AS (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM cstudent_cells
  ) WHERE rn = 1)
SELECT coalesce(l.row_key, r.row_key) AS row_key, coalesce(l.family, r.family) AS family,
  coalesce(l.qualifier, r.qualifier) AS qualifier, l.ts AS left_ts, l.value AS left_value, r.ts AS right_ts, r.value AS right_value,
  CASE WHEN r.value IS NULL THEN 'left_only' WHEN l.value IS NULL THEN 'right_only' ELSE 'changed' END AS status
FROM l FULL OUTER JOIN r ON l.row_key = r.row_key AND l.family = r.family AND l.qualifier = r.qualifier
WHERE l.value IS DISTINCT FROM r.value
