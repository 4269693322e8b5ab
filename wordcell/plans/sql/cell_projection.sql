-- One row per row key with the newest name, city and math score.
WITH n AS (SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM student_cells
  ) WHERE rn = 1)
SELECT row_key,
  max(value) FILTER (WHERE family = 'information' AND qualifier = 'name') AS information_name,
  max(value) FILTER (WHERE family = 'information' AND qualifier = 'city') AS information_city,
  max(value) FILTER (WHERE family = 'score' AND qualifier = 'math') AS score_math
FROM n GROUP BY row_key
