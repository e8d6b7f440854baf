-- Each key's words in offset order joined by dashes, upper-cased when two or more.
WITH wd AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM word_log WHERE key IS NOT NULL AND value IS NOT NULL
),
c AS (SELECT key, count(*) AS n, string_agg(value, '-' ORDER BY "offset") AS joined FROM wd GROUP BY key)
SELECT key, CASE WHEN n = 1 THEN joined ELSE upper(replace(replace(replace(replace(replace(replace(replace(replace(replace(joined, 'ß', 'SS'), 'ŉ', 'ʼN'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) END AS value FROM c
