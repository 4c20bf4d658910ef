-- One row per Avro message, with the nine fields or nine nulls.
SELECT msg_id, arrived_at, v IS NOT NULL AS is_valid, v[1] AS lon, v[2] AS lat, v[3] AS temp, v[4] AS pressure,
    v[5] AS humidity, v[6] AS temp_min, v[7] AS temp_max, v[8] AS id, v[9] AS datetime
FROM (
    SELECT msg_id, arrived_at, [(CASE WHEN z % 2 = 0 THEN z // 2 ELSE -(z + 1) // 2 END)::INTEGER FOR z IN [
        list_sum([(('0x' || substr(varint, 2 * i + 1, 2))::BIGINT & 127) << (7 * i) FOR i IN range(len(varint) // 2)])
        FOR varint IN varints]] AS v
    FROM (
        SELECT *, CASE WHEN regexp_full_match(hex(value), '(([89A-F].){0,3}[0-7].|([89A-F].){4}0.){9}')
            THEN regexp_extract_all(hex(value), '(?:[89A-F].)*[0-7].') END AS varints
        FROM avro_messages
    )
)
