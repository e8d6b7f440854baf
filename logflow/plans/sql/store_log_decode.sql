-- Typed store versions and deletes of keyed store records.
WITH sd_rec AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM store_log WHERE key IS NOT NULL
),
sd_json AS (
    SELECT *, CASE WHEN value <> '' AND json_valid(value) THEN value END AS vj FROM sd_rec
),
sd_obj AS (
    SELECT *, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS vo FROM sd_json
),
sd_f AS (
    SELECT *, json_type(vo, '$.locationId') AS t_loc, json_type(vo, '$.address') AS t_addr,
        json_type(vo, '$.contactNum') AS t_con,
        CASE WHEN json_type(vo, '$.address') = 'OBJECT' THEN json_extract(vo, '$.address') END AS addr
    FROM sd_obj
),
sd_r AS (
    SELECT *,
        CASE
            WHEN value IS NULL THEN NULL
            WHEN value = '' THEN 'empty'
            WHEN vj IS NULL THEN 'not_json'
            WHEN vo IS NULL THEN 'not_object'
            WHEN NOT list_has_all(['locationId', 'address', 'contactNum'], json_keys(vo)) THEN 'unknown_field'
            WHEN NOT (t_loc IS NULL OR t_loc IN ('NULL', 'VARCHAR')) THEN 'bad_location_id'
            WHEN NOT (t_addr IS NULL OR t_addr = 'NULL' OR (addr IS NOT NULL
                AND list_has_all(['addressLine1', 'addressLine2', 'city', 'state', 'zip'], json_keys(addr))
                AND coalesce(json_type(addr, '$.addressLine1') IN ('NULL', 'VARCHAR'), true)
                AND coalesce(json_type(addr, '$.addressLine2') IN ('NULL', 'VARCHAR'), true)
                AND coalesce(json_type(addr, '$.city') IN ('NULL', 'VARCHAR'), true)
                AND coalesce(json_type(addr, '$.state') IN ('NULL', 'VARCHAR'), true)
                AND coalesce(json_type(addr, '$.zip') IN ('NULL', 'VARCHAR'), true))) THEN 'bad_address'
            WHEN NOT (t_con IS NULL OR t_con IN ('NULL', 'VARCHAR')) THEN 'bad_contact_num'
        END AS reason
    FROM sd_f
),
stores_decoded AS (
    SELECT key, "partition", "offset", "timestamp", value IS NULL AS is_delete,
        json_extract_string(vo, '$.locationId') AS location_id,
        json_extract_string(addr, '$.addressLine1') AS address_line1,
        json_extract_string(addr, '$.addressLine2') AS address_line2,
        json_extract_string(addr, '$.city') AS city,
        json_extract_string(addr, '$.state') AS state,
        json_extract_string(addr, '$.zip') AS zip,
        json_extract_string(vo, '$.contactNum') AS contact_num
    FROM sd_r WHERE reason IS NULL
)
SELECT key, "partition", "offset", "timestamp", is_delete, location_id, address_line1, address_line2, city, state, zip, contact_num FROM stores_decoded
