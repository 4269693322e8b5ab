-- The word list, normalised, trimmed and distinct.
WITH dict AS (
  SELECT DISTINCT regexp_replace(translate(word, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　ABCDEFGHIJKLMNOPQRSTUVWXYZ', '!"#$%&''()*+,-./0123456789:;<=>?@abcdefghijklmnopqrstuvwxyz[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ abcdefghijklmnopqrstuvwxyz'), '^[\x00-\x20\x{FEFF}]+|[\x00-\x20\x{FEFF}]+$', '', 'g') AS w
  FROM segment_dict WHERE word IS NOT NULL
),
cjk_dict AS (SELECT w FROM dict WHERE w <> '' AND regexp_full_match(w, '[\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{AC00}-\x{D7AF}\x{F900}-\x{FAFF}]+'))
SELECT w AS word FROM dict WHERE w <> ''
