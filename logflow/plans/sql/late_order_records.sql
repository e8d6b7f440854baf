-- Orders whose branch stream time (per partition and type) has passed their 15 s window.
WITH od_rec AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM order_log WHERE value IS NOT NULL
),
od_json AS (
    SELECT *, CASE WHEN value <> '' AND json_valid(value) THEN value END AS vj FROM od_rec
),
od_obj AS (
    SELECT *, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS vo FROM od_json
),
od_f AS (
    SELECT *,
        json_type(vo, '$.orderId') AS t_oid, json_extract_string(vo, '$.orderId') AS s_oid,
        json_type(vo, '$.locationId') AS t_loc, json_extract_string(vo, '$.locationId') AS s_loc,
        json_type(vo, '$.finalAmount') AS t_amt, json_extract(vo, '$.finalAmount')::VARCHAR AS j_amt,
        json_extract_string(vo, '$.finalAmount') AS s_amt,
        json_type(vo, '$.orderType') AS t_type, json_extract_string(vo, '$.orderType') AS s_type,
        json_type(vo, '$.orderLineItems') AS t_items, json_extract(vo, '$.orderLineItems') AS j_items,
        json_type(vo, '$.orderedDateTime') AS t_odt, json_extract_string(vo, '$.orderedDateTime') AS s_odt
    FROM od_obj
),
od_v AS (
    SELECT *,
        CASE WHEN t_oid IN ('UBIGINT','BIGINT') THEN TRY_CAST(s_oid AS BIGINT)
             WHEN t_oid = 'VARCHAR' AND regexp_full_match(s_oid, '[0-9]+') THEN TRY_CAST(s_oid AS BIGINT) END AS order_id_v,
        CASE WHEN t_amt IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(j_amt AS DECIMAL(18,2))
             WHEN t_amt = 'VARCHAR' AND regexp_matches(s_amt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(s_amt AS DECIMAL(18,2)) END AS amount_v,
        CASE WHEN t_odt = 'VARCHAR' AND regexp_matches(s_odt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(s_odt AS TIMESTAMP) END AS odt_v,
        CASE WHEN t_items = 'ARRAY' THEN json_extract(j_items, '$[*]') END AS items_v
    FROM od_f
),
od_r AS (
    SELECT *,
        CASE
            WHEN value = '' THEN 'empty'
            WHEN vj IS NULL THEN 'not_json'
            WHEN vo IS NULL THEN 'not_object'
            WHEN NOT list_has_all(['orderId','locationId','finalAmount','orderType','orderLineItems','orderedDateTime'], json_keys(vo)) THEN 'unknown_field'
            WHEN NOT (t_oid IS NULL OR t_oid = 'NULL' OR order_id_v IS NOT NULL) THEN 'bad_order_id'
            WHEN NOT (t_loc IS NULL OR t_loc IN ('NULL', 'VARCHAR')) THEN 'bad_location_id'
            WHEN amount_v IS NULL THEN 'bad_final_amount'
            WHEN NOT (coalesce(t_type = 'VARCHAR' AND s_type IN ('GENERAL', 'RESTAURANT'), false)) THEN 'bad_order_type'
            WHEN NOT (t_items IS NULL OR t_items = 'NULL' OR (t_items = 'ARRAY' AND coalesce(list_bool_and(list_transform(items_v, lambda x:
                    json_type(x) = 'OBJECT'
                    AND list_has_all(['item', 'count', 'amount'], json_keys(x))
                    AND coalesce(json_type(x, '$.item') IN ('VARCHAR', 'NULL'), true)
                    AND (json_type(x, '$.count') IS NULL OR json_type(x, '$.count') = 'NULL'
                         OR (json_type(x, '$.count') IN ('UBIGINT','BIGINT') AND TRY_CAST(json_extract_string(x, '$.count') AS INTEGER) IS NOT NULL))
                    AND (json_type(x, '$.amount') IS NULL OR json_type(x, '$.amount') = 'NULL'
                         OR (json_type(x, '$.amount') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT','UHUGEINT') AND TRY_CAST(json_extract(x, '$.amount')::VARCHAR AS DECIMAL(18,2)) IS NOT NULL))
                 )), true))) THEN 'bad_line_items'
            WHEN NOT (t_odt IS NULL OR t_odt = 'NULL' OR odt_v IS NOT NULL) THEN 'bad_ordered_date_time'
        END AS reason
    FROM od_v
),
orders_valid AS (
    SELECT key, "partition", "offset", "timestamp",
        order_id_v AS order_id,
        CASE WHEN t_loc = 'VARCHAR' THEN s_loc END AS location_id,
        amount_v AS final_amount,
        s_type AS order_type,
        CASE WHEN t_items = 'ARRAY' THEN list_transform(items_v, lambda x: {
            'item': json_extract_string(x, '$.item'),
            'count': TRY_CAST(json_extract_string(x, '$.count') AS INTEGER),
            'amount': TRY_CAST(json_extract(x, '$.amount')::VARCHAR AS DECIMAL(18,2))}) END AS line_items,
        odt_v AS ordered_date_time,
        coalesce(date_trunc('millisecond', odt_v + INTERVAL 2 HOUR), TIMESTAMP '1970-01-01 00:00:00') AS event_time
    FROM od_r WHERE reason IS NULL
),
orders_st AS (
    SELECT *, max(event_time) OVER (PARTITION BY "partition", order_type ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
        to_timestamp(floor(epoch_ms(event_time) / 15000) * 15) AT TIME ZONE 'UTC' AS window_start
    FROM orders_valid WHERE location_id IS NOT NULL
),
orders_w AS (
    SELECT *, window_start + INTERVAL 15 SECOND AS window_end FROM orders_st
)
SELECT "partition", "offset", order_type, location_id, event_time, window_end, stream_time
FROM orders_w WHERE stream_time >= window_end
