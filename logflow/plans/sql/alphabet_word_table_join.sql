-- Current abbreviation and current description per code, both read as tables.
WITH a AS (SELECT key, arg_max({'v': value}, "offset") AS r FROM abbreviation_log WHERE key IS NOT NULL GROUP BY key),
d AS (SELECT key, arg_max({'v': value}, "offset") AS r FROM alphabet_log WHERE key IS NOT NULL GROUP BY key)
SELECT a.key, a.r.v AS abbreviation, d.r.v AS description
FROM a JOIN d ON a.key = d.key WHERE a.r.v IS NOT NULL AND d.r.v IS NOT NULL
