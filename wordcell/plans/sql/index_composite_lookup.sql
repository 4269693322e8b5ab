-- Students by registrar city, with their names, among rows holding both columns.
WITH probes AS (SELECT DISTINCT encode(city) AS probe FROM student_records WHERE city IS NOT NULL),
n AS (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM student_cells
  ) WHERE rn = 1)
SELECT p.probe AS city, nm.value AS name, c.row_key FROM probes p
JOIN n c ON c.family = 'information' AND c.qualifier = 'city' AND c.value = p.probe
JOIN n nm ON nm.row_key = c.row_key AND nm.family = 'information' AND nm.qualifier = 'name'
