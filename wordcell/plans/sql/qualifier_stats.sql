-- Rows, versions, most versions in a row and ts range of every family:qualifier.
WITH per_row AS (
  SELECT family, qualifier, row_key, count(DISTINCT ts) AS v, min(ts) AS lo, max(ts) AS hi
  FROM student_cells GROUP BY family, qualifier, row_key
)
SELECT family, qualifier, count(*)::BIGINT AS rows, sum(v)::BIGINT AS versions, max(v)::BIGINT AS max_versions,
  min(lo) AS min_ts, max(hi) AS max_ts
FROM per_row GROUP BY family, qualifier
