-- Corpus word counts with every CJK character as its own word.
WITH lines AS (SELECT line_id, translate(line, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　ABCDEFGHIJKLMNOPQRSTUVWXYZ', '!"#$%&''()*+,-./0123456789:;<=>?@abcdefghijklmnopqrstuvwxyz[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ abcdefghijklmnopqrstuvwxyz') AS n FROM text_lines),
t AS (SELECT unnest(list_concat(list_concat(regexp_extract_all(n, '[a-z]+'), regexp_extract_all(n, '[0-9](?:[0-9,.]*[0-9])?'), list_filter(regexp_extract_all(n, '[a-z0-9][a-z0-9#&+.@_-]*'), lambda t: NOT regexp_full_match(t, '[a-z]+') AND NOT regexp_full_match(t, '[0-9](?:[0-9,.]*[0-9])?'))), regexp_extract_all(n, '[\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{AC00}-\x{D7AF}\x{F900}-\x{FAFF}]'))) AS word FROM lines)
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word
