-- Word records that arrive after their 5 s tumbling window closed for their partition.
WITH wd AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM word_log WHERE key IS NOT NULL AND value IS NOT NULL
),
wst AS (
    SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
        max("timestamp") OVER (PARTITION BY "partition") AS final_time
    FROM wd
),
t AS (SELECT *, to_timestamp(floor(epoch_ms("timestamp") / 5000) * 5 + 5) AS window_end FROM wst)
SELECT "partition", "offset", key, value, "timestamp", window_end, stream_time FROM t WHERE stream_time >= window_end
