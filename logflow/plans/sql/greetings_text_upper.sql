-- Raw greeting payloads longer than five UTF-16 units, upper-cased.
SELECT DISTINCT ON ("partition", "offset") key, upper(replace(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'SS'), 'ŉ', 'ʼN'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) AS value, "partition", "offset"
FROM greeting_log WHERE value IS NOT NULL AND (length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 5
