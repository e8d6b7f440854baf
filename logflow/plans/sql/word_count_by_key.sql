-- Word records per key.
WITH wd AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM word_log WHERE key IS NOT NULL AND value IS NOT NULL
)
SELECT key, count(*) AS count FROM wd GROUP BY key
