SELECT timezone('UTC', call_timestamp)::DATE AS poll_date, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, count(DISTINCT cluster_id) AS cluster_count,
    timezone('UTC', min(call_timestamp)) AS first_call,
    timezone('UTC', max(call_timestamp)) AS last_call
FROM (SELECT *, count(*) AS copies FROM realtime_log GROUP BY ALL)
GROUP BY ALL
