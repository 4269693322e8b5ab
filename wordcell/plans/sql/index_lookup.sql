-- Students whose newest name equals a registrar name exactly.
WITH probes AS (SELECT DISTINCT encode(name) AS probe FROM student_records WHERE name IS NOT NULL)
SELECT p.probe AS name, n.row_key FROM probes p
JOIN (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM student_cells
  ) WHERE rn = 1) n ON n.family = 'information' AND n.qualifier = 'name' AND n.value = p.probe
