-- Lines of the biggest corpus file written to a new path.
WITH big AS (SELECT file_path FROM text_lines GROUP BY file_path ORDER BY count(*) DESC, file_path LIMIT 1)
SELECT true AS written, count(*)::BIGINT AS n_lines, sum(octet_length(encode(line)) + 1)::BIGINT AS n_bytes
FROM text_lines WHERE file_path = (SELECT file_path FROM big)
