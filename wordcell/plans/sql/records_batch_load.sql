-- What each export batch changes in table student when the batches are loaded in order.
WITH fields AS (
  SELECT batch_id, encode(student_no) AS row_key, epoch_us(updated_at) // 1000 AS ts, q, v FROM student_exports,
  LATERAL (VALUES ('name', name), ('gender', gender), ('city', city), ('class', class_name), ('email', email),
                  ('phone', phone), ('birth', strftime(birth_date, '%Y-%m-%d'))) f(q, v)
  WHERE v IS NOT NULL AND student_no <> ''
),
cells AS (SELECT batch_id, row_key, q, ts, max(encode(v)) AS value FROM fields GROUP BY ALL),
known AS (
  SELECT row_key, qualifier AS q, ts, max(value) AS value FROM student_cells WHERE family = 'information' GROUP BY ALL
),
compared AS (
  SELECT c.batch_id, c.value, coalesce(lag(c.value) OVER (PARTITION BY c.row_key, c.q, c.ts ORDER BY c.batch_id), k.value) AS old
  FROM cells c LEFT JOIN known k ON k.row_key = c.row_key AND k.q = c.q AND k.ts = c.ts
),
changes AS (
  SELECT batch_id, count(*) AS cells, count(*) FILTER (old IS NULL) AS added, count(*) FILTER (old <> value) AS replaced,
    count(*) FILTER (old = value) AS unchanged
  FROM compared GROUP BY batch_id
),
totals AS (
  SELECT batch_id, count(*) AS records, count(*) FILTER (student_no IS NULL OR student_no = '') AS rejected
  FROM student_exports GROUP BY batch_id
)
SELECT batch_id, records, rejected, coalesce(cells, 0) AS cells, coalesce(added, 0) AS added,
  coalesce(replaced, 0) AS replaced, coalesce(unchanged, 0) AS unchanged
FROM totals LEFT JOIN changes USING (batch_id)
