SELECT msg_id, partition_no, key, start_offset, IF(msg_offset < start_offset, 'backfill', 'live') AS route, value_hex
FROM transcoded_json
LEFT JOIN (
    SELECT partition_no, max(msg_offset) + 1 AS start_offset
    FROM json_messages
    WHERE floor(epoch(arrived_at) / 86400) < (SELECT floor(epoch(max(arrived_at)) / 86400) FROM json_messages)
    GROUP BY ALL
) USING (partition_no)
