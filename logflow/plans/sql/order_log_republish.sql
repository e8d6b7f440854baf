-- Every distinct order record re-stamped four seconds later for partition 0.
SELECT DISTINCT ON ("partition", "offset") key, value, "timestamp" + INTERVAL 4 SECOND AS "timestamp",
    0 AS "partition", "partition" AS source_partition, "offset" AS source_offset
FROM order_log
