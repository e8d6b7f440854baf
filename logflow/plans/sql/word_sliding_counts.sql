-- Record-defined 5 s sliding windows per key, both ends included, final results only.
WITH wd AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM word_log WHERE key IS NOT NULL AND value IS NOT NULL
),
wst AS (
    SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
        max("timestamp") OVER (PARTITION BY "partition") AS final_time
    FROM wd
),
kept AS (SELECT * FROM wst WHERE epoch_ms("timestamp") + 5001 > epoch_ms(stream_time)),
cand AS (
    SELECT DISTINCT key, e, final_time FROM (
        SELECT key, epoch_ms("timestamp") AS e, final_time FROM kept
        UNION ALL SELECT key, epoch_ms("timestamp") + 5001 AS e, final_time FROM kept)
)
SELECT c.key, make_timestamp((c.e - 5000) * 1000) AS window_start, make_timestamp(c.e * 1000) AS window_end,
    count(*) AS count
FROM cand c JOIN kept k ON k.key = c.key
    AND epoch_ms(k."timestamp") BETWEEN c.e - 5000 AND c.e
    AND c.e >= epoch_ms(k.stream_time)
WHERE c.e <= epoch_ms(c.final_time)
GROUP BY ALL
