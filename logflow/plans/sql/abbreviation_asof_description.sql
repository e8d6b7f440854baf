-- Every abbreviation record with its code's description as of the record's time.
WITH ab AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM abbreviation_log WHERE key IS NOT NULL AND value IS NOT NULL
),
d AS (SELECT DISTINCT ON ("partition", "offset") * FROM alphabet_log WHERE key IS NOT NULL),
p AS (
    SELECT ab."partition", ab."offset", arg_max({'v': d.value}, {'t': d."timestamp", 'o': d."offset"}) AS r
    FROM ab JOIN d ON ab.key = d.key AND d."timestamp" <= ab."timestamp" GROUP BY ALL
)
SELECT ab.key, ab.value AS abbreviation, p.r.v AS description, ab."timestamp", ab."partition", ab."offset"
FROM ab JOIN p ON ab."partition" = p."partition" AND ab."offset" = p."offset"
WHERE p.r.v IS NOT NULL
