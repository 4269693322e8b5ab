-- Table student with the export batches loaded: null fields hide all versions up to their record's time.
WITH fields AS (
  SELECT batch_id, encode(student_no) AS row_key, epoch_us(updated_at) // 1000 AS ts, q, v FROM student_exports,
  LATERAL (VALUES ('name', name), ('gender', gender), ('city', city), ('class', class_name), ('email', email),
                  ('phone', phone), ('birth', strftime(birth_date, '%Y-%m-%d'))) f(q, v)
  WHERE student_no <> ''
),
cells AS (
  SELECT -1 AS batch_id, row_key, family, qualifier, ts, value FROM student_cells UNION ALL
  SELECT batch_id, row_key, 'information', q, ts, encode(v) FROM fields WHERE v IS NOT NULL
),
deletes AS (SELECT row_key, 'information' AS family, q AS qualifier, max(ts) AS deleted FROM fields WHERE v IS NULL GROUP BY ALL),
merged AS (
  SELECT row_key, family, qualifier, ts, value FROM cells LEFT JOIN deletes USING (row_key, family, qualifier) WHERE deleted IS NULL OR ts > deleted
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY batch_id DESC, value DESC) = 1
)
SELECT row_key, family, qualifier, ts, value FROM merged
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= 3
