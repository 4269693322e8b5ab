-- Newest versions of information:name and information:city.
SELECT * FROM (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM student_cells
  ) WHERE rn = 1)
WHERE (family = 'information' AND qualifier = 'name') OR (family = 'information' AND qualifier = 'city')
