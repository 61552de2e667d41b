-- uses: passage_delays
SELECT cluster_id, line_id, count(*) AS arrivals, count(*) FILTER (lost > 0) AS disrupted_arrivals,
    sum(planned)::BIGINT AS connections, sum(lost)::BIGINT AS missed, missed / connections AS missed_share
FROM (
    SELECT cluster_id, a.line_id, count(*) AS planned,
        count(*) FILTER (b.scheduled_arrival::BIGINT + b.delay - a.scheduled_arrival - a.delay < 120) AS lost
    FROM passage_delays a JOIN passage_delays b USING (cluster_id, service_day)
    WHERE a.line_id != b.line_id AND b.scheduled_arrival::BIGINT - a.scheduled_arrival BETWEEN 120 AND 600
    GROUP BY cluster_id, service_day, a.line_id, a.pattern_id, a.stop_id, a.trip_id, a.scheduled_arrival
)
GROUP BY cluster_id, line_id
