SELECT DISTINCT service_id, try_strptime(date::VARCHAR, '%Y%m%d')::DATE AS service_date
FROM calendar_dates
WHERE date BETWEEN 10000000 AND 99999999 AND service_date IS NOT NULL
