-- Each registrar record beside what table student held at its time, field by field.
WITH fields AS (
  SELECT row_number() OVER () AS record, student_no, updated_at, name, gender, city, class_name, email, phone, birth_date
  FROM student_records WHERE student_no <> ''
),
asked AS (
  SELECT record, student_no, updated_at, q AS qualifier, encode(v) AS record_value FROM fields,
  LATERAL (VALUES ('name', name), ('gender', gender), ('city', city), ('class', class_name), ('email', email),
                  ('phone', phone), ('birth', strftime(birth_date, '%Y-%m-%d'))) f(q, v)
),
held AS (
  SELECT a.record, a.qualifier, max(struct_pack(ts := c.ts, v := c.value)) AS newest
  FROM asked a JOIN student_cells c ON c.row_key = encode(a.student_no) AND c.family = 'information' AND c.qualifier = a.qualifier
    AND c.ts <= epoch_us(a.updated_at) // 1000
  GROUP BY ALL
)
SELECT student_no, updated_at, qualifier, record_value, newest.ts AS table_ts, newest.v AS table_value,
  CASE WHEN newest IS NULL THEN 'record_only' WHEN record_value IS NULL THEN 'table_only'
       WHEN record_value = newest.v THEN 'equal' ELSE 'different' END AS status
FROM asked LEFT JOIN held USING (record, qualifier) WHERE record_value IS NOT NULL OR newest IS NOT NULL
