-- Highest-offset record per key of the words changelog; null latest values delete.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") * FROM word_log WHERE key IS NOT NULL),
l AS (SELECT r.* FROM r JOIN (SELECT key, max("offset") AS mo FROM r GROUP BY key) m
      ON r.key = m.key AND r."offset" = m.mo)
SELECT key, value, "timestamp", "partition", "offset" FROM l WHERE value IS NOT NULL
