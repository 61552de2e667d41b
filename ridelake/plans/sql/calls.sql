-- Distinct calls, with their stop code and their times in seconds.
SELECT DISTINCT *, lpad(left(stop_id, 4), 4, '0') AS stop_code,
    CASE WHEN arrival_time SIMILAR TO '\d?\d:\d\d:\d\d' THEN
        arrival_time[:-7]::INT * 3600 + arrival_time[-5:-4]::INT * 60 + arrival_time[-2:]::INT
    END AS arrival,
    CASE WHEN departure_time SIMILAR TO '\d?\d:\d\d:\d\d' THEN
        departure_time[:-7]::INT * 3600 + departure_time[-5:-4]::INT * 60 + departure_time[-2:]::INT
    END AS departure
FROM stop_times
