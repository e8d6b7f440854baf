-- Latest word per key when it is longer than two UTF-16 units, upper-cased.
WITH l AS (SELECT key, arg_max({'v': value}, "offset") AS r FROM word_log WHERE key IS NOT NULL GROUP BY key)
SELECT key, upper(replace(replace(replace(replace(replace(replace(replace(replace(replace(r.v, 'ß', 'SS'), 'ŉ', 'ʼN'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) AS value FROM l WHERE r.v IS NOT NULL AND (length(r.v) + length(regexp_replace(r.v, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 2
