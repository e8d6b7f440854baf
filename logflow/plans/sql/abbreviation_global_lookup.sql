-- Every abbreviation record with its code's final description.
WITH ab AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM abbreviation_log WHERE key IS NOT NULL AND value IS NOT NULL
),
d AS (SELECT key, arg_max({'v': value}, "offset") AS r FROM alphabet_log WHERE key IS NOT NULL GROUP BY key)
SELECT ab.key, ab.value AS abbreviation, d.r.v AS description, ab."timestamp", ab."partition", ab."offset"
FROM ab JOIN d ON ab.key = d.key WHERE d.r.v IS NOT NULL
