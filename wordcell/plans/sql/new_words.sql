-- Frequent strings of CJK characters that hold together, stand in varied surroundings and are no dictionary words.
WITH lines AS (SELECT line_id, file_path, translate(line, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　ABCDEFGHIJKLMNOPQRSTUVWXYZ', '!"#$%&''()*+,-./0123456789:;<=>?@abcdefghijklmnopqrstuvwxyz[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ abcdefghijklmnopqrstuvwxyz') AS n FROM text_lines),
line_runs AS (SELECT line_id, file_path, unnest(regexp_extract_all(n, '[\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{AC00}-\x{D7AF}\x{F900}-\x{FAFF}]+')) AS run FROM lines),
runs AS (SELECT run, count(*) AS w FROM line_runs GROUP BY run),
total AS (SELECT sum(length(run) * w) AS n FROM runs),
dict AS (
  SELECT DISTINCT regexp_replace(translate(word, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　ABCDEFGHIJKLMNOPQRSTUVWXYZ', '!"#$%&''()*+,-./0123456789:;<=>?@abcdefghijklmnopqrstuvwxyz[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ abcdefghijklmnopqrstuvwxyz'), '^[\x00-\x20\x{FEFF}]+|[\x00-\x20\x{FEFF}]+$', '', 'g') AS w
  FROM segment_dict WHERE word IS NOT NULL
),
strings AS (
  SELECT substr(run, i, l) AS s, CASE WHEN i > 1 THEN substr(run, i - 1, 1) ELSE '' END AS before, substr(run, i + l, 1) AS after, w
  FROM runs, LATERAL (SELECT unnest(range(1, length(run) + 1)) AS i) p, (VALUES (1), (2), (3), (4)) sizes(l) WHERE i + l <= length(run) + 1
),
counts AS (SELECT s, sum(w)::BIGINT AS cnt FROM strings GROUP BY s HAVING sum(w) >= 10),
firm AS (
  SELECT c.s, c.cnt, min(c.cnt * total.n::DOUBLE / (a.cnt::DOUBLE * b.cnt)) AS cohesion
  FROM counts c, total, (VALUES (1), (2), (3)) cuts(k), counts a, counts b
  WHERE k < length(c.s) AND a.s = substr(c.s, 1, k) AND b.s = substr(c.s, k + 1) AND c.s NOT IN (SELECT w FROM dict)
  GROUP BY c.s, c.cnt HAVING cohesion >= 100
),
sides AS (
  SELECT s, cnt, side, sum(w) / cnt::DOUBLE AS p FROM (
    SELECT s, cnt, 'l' || before AS side, w FROM strings JOIN firm USING (s) UNION ALL
    SELECT s, cnt, 'r' || after, w FROM strings JOIN firm USING (s)
  ) GROUP BY s, cnt, side
),
entropies AS (
  SELECT s, -sum(p * ln(p)) FILTER (side LIKE 'l%') AS left_entropy, -sum(p * ln(p)) FILTER (side LIKE 'r%') AS right_entropy FROM sides GROUP BY s
)
SELECT s AS word, cnt, cohesion, left_entropy, right_entropy FROM firm JOIN entropies USING (s) WHERE left_entropy >= 1 AND right_entropy >= 1
