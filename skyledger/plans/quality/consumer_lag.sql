WITH readers AS (
    SELECT group_name, partition_no, arg_max(next_offset, (committed_at, commit_id)) AS next_offset,
        count(*) FILTER (next_offset < before) AS n_rewinds
    FROM (
        SELECT *, lag(next_offset) OVER (PARTITION BY group_name, partition_no ORDER BY committed_at, commit_id) AS before
        FROM (SELECT DISTINCT * FROM offset_commits)
    )
    GROUP BY ALL
)
SELECT group_name, readers.partition_no, next_offset, n_rewinds, count(msg_id) AS n_pending,
    min(arrived_at) AS oldest_pending
FROM readers
LEFT JOIN json_messages ON json_messages.partition_no = readers.partition_no AND msg_offset >= next_offset
GROUP BY ALL
