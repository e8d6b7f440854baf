-- Distinct words per key in code-point order and the count of all records.
WITH wd AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM word_log WHERE key IS NOT NULL AND value IS NOT NULL
)
SELECT key, list_sort(list_distinct(list(value))) AS words, count(*) AS running_count FROM wd GROUP BY key
