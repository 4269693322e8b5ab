-- The newest 3 versions of every cell, numbered.
WITH c AS (SELECT row_key, family, qualifier, ts, max(value) AS value FROM student_cells GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS version FROM c)
SELECT row_key, family, qualifier, ts, value, version::INTEGER AS version FROM r WHERE version <= 3
