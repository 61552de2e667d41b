-- uses: line_punctuality_daily
SELECT d.line_id, d.service_date, d.median_delay, count(h.line_id) AS history_days,
    if(history_days >= 5, median(h.median_delay), NULL) AS baseline,
    d.median_delay > baseline + 120 AS unusual
FROM line_punctuality_daily d
LEFT JOIN line_punctuality_daily h
    ON h.line_id = d.line_id AND h.service_date BETWEEN d.service_date - 14 AND d.service_date - 1
GROUP BY d.line_id, d.service_date, d.median_delay
