-- Closed 5 s tumbling counts per key; late records are not counted.
WITH wd AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM word_log WHERE key IS NOT NULL AND value IS NOT NULL
),
wst AS (
    SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
        max("timestamp") OVER (PARTITION BY "partition") AS final_time
    FROM wd
),
t AS (SELECT *, to_timestamp(floor(epoch_ms("timestamp") / 5000) * 5) AS window_start FROM wst)
SELECT key, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS count
FROM t WHERE stream_time < window_start + INTERVAL 5 SECOND AND window_start + INTERVAL 5 SECOND <= final_time
GROUP BY ALL
