WITH dated AS MATERIALIZED (SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date FROM parsed_json)
SELECT batch_date, partition_no, 'bridge' AS group_name, max(msg_offset) + 1 AS next_offset,
    count(*) FILTER (arrival_date = batch_date) AS n_published,
    count(*) FILTER (arrival_date = batch_date AND NOT is_readable) AS n_unreadable
FROM (SELECT DISTINCT arrival_date AS batch_date FROM dated) JOIN dated ON arrival_date <= batch_date
GROUP BY ALL
