-- Composite city,name index over rows holding both columns.
SELECT * FROM (SELECT city.value || '\x5F'::BLOB || name.value || '\x5F'::BLOB || city.row_key AS row_key, 'f' AS family, 'c' AS qualifier,
    1735689600000::BIGINT AS ts, max(city.row_key) AS value
  FROM (SELECT * FROM (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM student_cells
  ) WHERE rn = 1) WHERE family = 'information' AND qualifier = 'city') city
  JOIN (SELECT * FROM (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM student_cells
  ) WHERE rn = 1) WHERE family = 'information' AND qualifier = 'name') name USING (row_key)
  GROUP BY 1)
