-- The filtered, upper-cased table value after every keyed word record.
SELECT DISTINCT ON ("partition", "offset") key, "partition", "offset", "timestamp",
    CASE WHEN value IS NULL OR (length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 2 THEN NULL ELSE upper(replace(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'SS'), 'ŉ', 'ʼN'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) END AS value
FROM word_log WHERE key IS NOT NULL
