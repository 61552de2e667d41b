-- uses: service_dates
SELECT strftime(d, '%Y%m%d')::INT AS id, d AS date_actual, epoch(d)::BIGINT AS epoch,
    day(d) || if(day(d) // 10 = 1, 'th', coalesce(['st', 'nd', 'rd'][day(d) % 10], 'th')) AS day_suffix,
    printf('%-9s', dayname(d)) AS day_name, isodow(d)::INT AS day_of_week, day(d)::INT AS day_of_month,
    (d - quarter_start + 1)::INT AS day_of_quarter, dayofyear(d)::INT AS day_of_year,
    ((day(d) + 6) // 7)::INT AS week_of_month, week(d)::INT AS week_of_year,
    strftime(d, '%G-W%V-%u') AS week_of_year_iso, month(d)::INT AS month_actual,
    printf('%-9s', monthname(d)) AS month_name, strftime(d, '%b') AS month_name_abbreviated,
    quarter(d)::INT AS quarter_actual,
    ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
    isoyear(d)::INT AS year_actual, date_trunc('week', d)::DATE AS first_day_of_week,
    first_day_of_week + 6 AS last_day_of_week, make_date(year(d), month(d), 1) AS first_day_of_month,
    last_day(d) AS last_day_of_month, quarter_start AS first_day_of_quarter,
    last_day(quarter_start + 70) AS last_day_of_quarter, make_date(year(d), 1, 1) AS first_day_of_year,
    make_date(year(d), 12, 31) AS last_day_of_year, strftime(d, '%m%Y') AS mmyyyy,
    strftime(d, '%m%d%Y') AS mmddyyyy, isodow(d) > 5 AS weekend_indr,
    service_count, route_count, trip_count
FROM (
    SELECT service_date AS d, date_trunc('quarter', service_date)::DATE AS quarter_start,
        count(DISTINCT service_id) AS service_count, count(DISTINCT route_id) AS route_count,
        count(*) AS trip_count
    FROM trips JOIN service_dates USING (service_id) GROUP BY service_date
)
WHERE year(d) BETWEEN 1970 AND 2049
