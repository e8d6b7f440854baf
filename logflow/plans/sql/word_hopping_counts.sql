-- Closed 5 s windows starting every 3 s per key, with bounds in Chicago local time.
WITH wd AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM word_log WHERE key IS NOT NULL AND value IS NOT NULL
),
wst AS (
    SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
        max("timestamp") OVER (PARTITION BY "partition") AS final_time
    FROM wd
),
s AS (SELECT *, unnest([floor(epoch_ms("timestamp") / 3000), floor(epoch_ms("timestamp") / 3000) - 1]) AS k FROM wst),
t AS (SELECT *, to_timestamp(k * 3) AS window_start FROM s),
u AS (SELECT * FROM t WHERE window_start <= "timestamp" AND "timestamp" < window_start + INTERVAL 5 SECOND)
SELECT key, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS count,
    timezone('America/Chicago', window_start) AS window_start_local,
    timezone('America/Chicago', window_start + INTERVAL 5 SECOND) AS window_end_local
FROM u WHERE stream_time < window_start + INTERVAL 5 SECOND AND window_start + INTERVAL 5 SECOND <= final_time
GROUP BY ALL
