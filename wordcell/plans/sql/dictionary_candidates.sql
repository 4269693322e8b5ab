-- Strings of two or more adjacent CJK characters that no dictionary word covers.
WITH lines AS (SELECT line_id, file_path, translate(line, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　ABCDEFGHIJKLMNOPQRSTUVWXYZ', '!"#$%&''()*+,-./0123456789:;<=>?@abcdefghijklmnopqrstuvwxyz[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ abcdefghijklmnopqrstuvwxyz') AS n FROM text_lines),
line_runs AS (SELECT line_id, file_path, unnest(regexp_extract_all(n, '[\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{AC00}-\x{D7AF}\x{F900}-\x{FAFF}]+')) AS run FROM lines),
distinct_runs AS (SELECT DISTINCT run FROM line_runs),
dict AS (
  SELECT DISTINCT regexp_replace(translate(word, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　ABCDEFGHIJKLMNOPQRSTUVWXYZ', '!"#$%&''()*+,-./0123456789:;<=>?@abcdefghijklmnopqrstuvwxyz[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ abcdefghijklmnopqrstuvwxyz'), '^[\x00-\x20\x{FEFF}]+|[\x00-\x20\x{FEFF}]+$', '', 'g') AS w
  FROM segment_dict WHERE word IS NOT NULL
),
cjk_dict AS (SELECT w FROM dict WHERE w <> '' AND regexp_full_match(w, '[\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{AC00}-\x{D7AF}\x{F900}-\x{FAFF}]+')),
lens AS (SELECT DISTINCT length(w) AS l FROM cjk_dict),
pos AS (SELECT r.run, p.s FROM distinct_runs r, LATERAL (SELECT unnest(range(0, length(r.run))) AS s) p),
occ AS (
  SELECT p.run, p.s, lens.l, d.w FROM pos p JOIN lens ON p.s + lens.l <= length(p.run)
  JOIN cjk_dict d ON d.w = substr(p.run, p.s + 1, lens.l)
),
covered AS (SELECT DISTINCT o.run, o.s + k.k AS s FROM occ o, LATERAL (SELECT unnest(range(0, o.l)) AS k) k),
gaps AS (
  SELECT p.run, p.s, p.s - row_number() OVER (PARTITION BY p.run ORDER BY p.s) AS gap
  FROM pos p ANTI JOIN covered c ON c.run = p.run AND c.s = p.s
),
candidates AS (SELECT run, substr(run, min(s) + 1, count(*)) AS candidate FROM gaps GROUP BY run, gap HAVING count(*) > 1)
SELECT candidate, count(*)::BIGINT AS cnt, count(DISTINCT file_path)::BIGINT AS files
FROM line_runs JOIN candidates USING (run) GROUP BY candidate
