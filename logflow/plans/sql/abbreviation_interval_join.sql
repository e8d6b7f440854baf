-- Abbreviation and description records of a code at most 5 s apart, bounds included.
WITH ab AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM abbreviation_log WHERE key IS NOT NULL AND value IS NOT NULL
),
d AS (SELECT DISTINCT ON ("partition", "offset") * FROM alphabet_log WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT ab.key, ab.value AS abbreviation, d.value AS description, ab."timestamp" AS abbreviation_ts,
    d."timestamp" AS description_ts, ab."partition" AS abbreviation_partition, ab."offset" AS abbreviation_offset,
    d."partition" AS description_partition, d."offset" AS description_offset
FROM ab JOIN d ON ab.key = d.key AND abs(epoch_ms(ab."timestamp") - epoch_ms(d."timestamp")) <= 5000
