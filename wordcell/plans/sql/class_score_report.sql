-- Results of every class in every subject by the newest cells; only plain decimal numbers are scores.
WITH newest AS (
  SELECT row_key, family, qualifier, max(struct_pack(ts := ts, v := value)).v AS value FROM student_cells
  WHERE (family = 'information' AND qualifier = 'class') OR (family = 'score' AND qualifier IN ('math', 'chinese', 'english', 'physics'))
  GROUP BY ALL
),
results AS (
  SELECT decode(c.value) AS class, s.qualifier AS subject,
    regexp_replace(translate(decode(s.value), '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　ABCDEFGHIJKLMNOPQRSTUVWXYZ', '!"#$%&''()*+,-./0123456789:;<=>?@abcdefghijklmnopqrstuvwxyz[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ abcdefghijklmnopqrstuvwxyz'), '^[\x00-\x20\x{FEFF}]+|[\x00-\x20\x{FEFF}]+$', '', 'g') AS score
  FROM newest c JOIN newest s USING (row_key) WHERE c.family = 'information' AND s.family = 'score'
),
numbers AS (SELECT class, subject, CASE WHEN regexp_full_match(score, '[0-9]+([.][0-9]+)?') THEN score::DOUBLE END AS score FROM results)
SELECT class, subject, count(*) AS students, count(score) AS scored, avg(score) AS mean, min(score) AS lowest, max(score) AS highest
FROM numbers GROUP BY class, subject
