-- Registrar cells upserted into student, 3 versions per cell.
WITH rec AS (SELECT * FROM student_records WHERE student_no IS NOT NULL AND student_no <> ''),
fields AS (
  SELECT encode(student_no) AS row_key, epoch_us(updated_at) // 1000 AS ts, q, v FROM rec,
  LATERAL (VALUES ('name', name), ('gender', gender), ('city', city), ('class', class_name), ('email', email),
                  ('phone', phone), ('birth', strftime(birth_date, '%Y-%m-%d'))) f(q, v)
  WHERE v IS NOT NULL
),
rcells AS (SELECT row_key, 'information' AS family, q AS qualifier, ts, max(encode(v)) AS value FROM fields GROUP BY row_key, q, ts),
u AS (
  SELECT row_key, family, qualifier, ts, value, 0 AS side FROM student_cells
  UNION ALL SELECT row_key, family, qualifier, ts, value, 1 AS side FROM rcells
),
resolved AS (SELECT row_key, family, qualifier, ts, arg_max(value, (side, value)) AS value FROM u GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn FROM resolved)
SELECT row_key, family, qualifier, ts, value FROM ranked WHERE rn <= 3
