-- uses: stream_realtime_arrivals
SELECT * FROM stream_realtime_arrivals
WHERE cluster_id IN (SELECT code FROM line_clusters WHERE contains(code, 'SEM:'))
