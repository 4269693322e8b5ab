-- Letter and digit tokens of documents.text, counted.
WITH d AS (SELECT translate(text, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　ABCDEFGHIJKLMNOPQRSTUVWXYZ', '!"#$%&''()*+,-./0123456789:;<=>?@abcdefghijklmnopqrstuvwxyz[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ abcdefghijklmnopqrstuvwxyz') AS n FROM documents),
t AS (SELECT unnest(list_concat(regexp_extract_all(n, '[a-z]+'), regexp_extract_all(n, '[0-9](?:[0-9,.]*[0-9])?'), list_filter(regexp_extract_all(n, '[a-z0-9][a-z0-9#&+.@_-]*'), lambda t: NOT regexp_full_match(t, '[a-z]+') AND NOT regexp_full_match(t, '[0-9](?:[0-9,.]*[0-9])?')))) AS word FROM d)
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word
