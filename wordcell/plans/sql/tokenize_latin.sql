-- Per line: letter, number and mixed tokens with their counts.
WITH lines AS (SELECT line_id, translate(line, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　ABCDEFGHIJKLMNOPQRSTUVWXYZ', '!"#$%&''()*+,-./0123456789:;<=>?@abcdefghijklmnopqrstuvwxyz[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ abcdefghijklmnopqrstuvwxyz') AS n FROM text_lines),
t AS (SELECT line_id, unnest(list_concat(regexp_extract_all(n, '[a-z]+'), regexp_extract_all(n, '[0-9](?:[0-9,.]*[0-9])?'), list_filter(regexp_extract_all(n, '[a-z0-9][a-z0-9#&+.@_-]*'), lambda t: NOT regexp_full_match(t, '[a-z]+') AND NOT regexp_full_match(t, '[0-9](?:[0-9,.]*[0-9])?')))) AS token FROM lines)
SELECT line_id, token, count(*)::BIGINT AS n FROM t GROUP BY line_id, token
