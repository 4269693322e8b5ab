-- Newest cstudent cells merged into student, 3 versions per cell.
WITH src AS (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM cstudent_cells
  ) WHERE rn = 1),
u AS (
  SELECT row_key, family, qualifier, ts, value, 0 AS side FROM student_cells
  UNION ALL SELECT row_key, family, qualifier, ts, value, 1 AS side FROM src
),
resolved AS (SELECT row_key, family, qualifier, ts, arg_max(value, (side, value)) AS value FROM u GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn FROM resolved)
SELECT row_key, family, qualifier, ts, value FROM ranked WHERE rn <= 3
