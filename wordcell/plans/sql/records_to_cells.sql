-- One cell per filled field of every registrar record with a student number.
WITH rec AS (SELECT * FROM student_records WHERE student_no IS NOT NULL AND student_no <> ''),
fields AS (
  SELECT encode(student_no) AS row_key, epoch_us(updated_at) // 1000 AS ts, q, v FROM rec,
  LATERAL (VALUES ('name', name), ('gender', gender), ('city', city), ('class', class_name), ('email', email),
                  ('phone', phone), ('birth', strftime(birth_date, '%Y-%m-%d'))) f(q, v)
  WHERE v IS NOT NULL
),
rcells AS (SELECT row_key, 'information' AS family, q AS qualifier, ts, max(encode(v)) AS value FROM fields GROUP BY row_key, q, ts)
SELECT row_key, family, qualifier, ts, value FROM rcells
