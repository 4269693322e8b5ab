-- Name-index keys produced by two or more source rows.
SELECT n.value || '\x5F'::BLOB || n.row_key AS index_key, count(*)::BIGINT AS sources, max(n.row_key) AS winner
FROM (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM student_cells
  ) WHERE rn = 1) n WHERE n.family = 'information' AND n.qualifier = 'name'
GROUP BY 1 HAVING count(*) >= 2
