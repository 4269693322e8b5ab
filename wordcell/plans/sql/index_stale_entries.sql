-- Entries of the rebuilt name index that no longer match the source.
WITH idx AS (SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value FROM (
    SELECT * FROM (SELECT n.value || '\x5F'::BLOB || n.row_key AS row_key, 'f' AS family, 'c' AS qualifier, 1704067200000::BIGINT AS ts,
    max(n.row_key) AS value
  FROM (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM (SELECT * FROM student_cells WHERE ts < 1704067200000)
  ) WHERE rn = 1) n
  WHERE n.family = 'information' AND n.qualifier = 'name'
  GROUP BY 1)
    UNION ALL SELECT * FROM (SELECT n.value || '\x5F'::BLOB || n.row_key AS row_key, 'f' AS family, 'c' AS qualifier, 1735689600000::BIGINT AS ts,
    max(n.row_key) AS value
  FROM (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM (SELECT * FROM student_cells WHERE true)
  ) WHERE rn = 1) n
  WHERE n.family = 'information' AND n.qualifier = 'name'
  GROUP BY 1)
  ) GROUP BY row_key, family, qualifier),
cur AS (SELECT row_key, value FROM (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM student_cells
  ) WHERE rn = 1) WHERE family = 'information' AND qualifier = 'name')
SELECT idx.row_key AS index_key, idx.value AS source_row_key,
  unhex(left(hex(idx.row_key), 2 * (octet_length(idx.row_key) - octet_length(idx.value) - 1))) AS indexed_value,
  cur.value AS current_value
FROM idx LEFT JOIN cur ON cur.row_key = idx.value
WHERE cur.value IS DISTINCT FROM unhex(left(hex(idx.row_key), 2 * (octet_length(idx.row_key) - octet_length(idx.value) - 1)))
