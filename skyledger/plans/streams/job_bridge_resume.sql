SELECT msg_id, partition_no, msg_offset, key, value_hex
FROM transcoded_json
JOIN (
    SELECT partition_no, arg_max(next_offset, (committed_at, commit_id)) AS position
    FROM offset_commits
    WHERE group_name = 'bridge'
    GROUP BY ALL
) USING (partition_no)
WHERE msg_offset >= position
