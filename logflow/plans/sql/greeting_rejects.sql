-- Greeting records rejected at decoding or at the transform, whatever their key.
WITH gr_rec AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM greeting_log WHERE value IS NOT NULL
),
gr_json AS (
    SELECT *, CASE WHEN value <> '' AND json_valid(value) THEN value END AS vj FROM gr_rec
),
gr_obj AS (
    SELECT *, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS vo FROM gr_json
),
gr_f AS (
    SELECT *, json_type(vo, '$.message') AS t_msg, json_extract_string(vo, '$.message') AS s_msg,
        json_type(vo, '$.timeStamp') AS t_ts, json_extract_string(vo, '$.timeStamp') AS s_ts,
        CASE WHEN json_type(vo, '$.timeStamp') = 'VARCHAR' AND regexp_matches(json_extract_string(vo, '$.timeStamp'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$')
             THEN TRY_CAST(json_extract_string(vo, '$.timeStamp') AS TIMESTAMP) END AS ts_v
    FROM gr_obj
),
gr_s AS (
    SELECT *,
        CASE
            WHEN value = '' OR vj IS NULL OR vo IS NULL
              OR NOT list_has_all(['message', 'timeStamp'], json_keys(vo))
              OR NOT (t_msg IS NULL OR t_msg IN ('NULL', 'VARCHAR'))
              OR NOT (t_ts IS NULL OR t_ts = 'NULL' OR ts_v IS NOT NULL) THEN 'decode'
            WHEN t_msg IS NULL OR t_msg = 'NULL' OR s_msg = 'Transient Error' THEN 'transform'
        END AS stage
    FROM gr_f
),
greetings_kept AS (
    SELECT key, upper(replace(replace(replace(replace(replace(replace(replace(replace(replace(s_msg, 'ß', 'SS'), 'ŉ', 'ʼN'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) AS message, ts_v AS time_stamp, "partition", "offset"
    FROM gr_s WHERE stage IS NULL AND key IS NOT NULL
)
SELECT "partition", "offset", stage, key, value FROM gr_s WHERE stage IS NOT NULL
