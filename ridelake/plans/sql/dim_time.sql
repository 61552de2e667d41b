-- uses: survey_by_mode
SELECT row_number() OVER (ORDER BY timelaps) AS timelaps_id, timelaps AS timelaps_label,
    replace(timelaps[1:5], 'H', ':') || ':00' AS start_hour,
    replace(timelaps[7:11], 'H', ':') || ':00' AS end_hour,
    CASE WHEN end_hour < '07:30:00' OR end_hour > '21:30:00' THEN 'NUIT'
        WHEN end_hour <= '11:30:00' THEN 'MATIN'
        WHEN end_hour <= '13:30:00' THEN 'MIDI'
        WHEN end_hour <= '18:30:00' THEN 'APRES-MIDI'
        ELSE 'SOIR'
    END AS hour_class
FROM (SELECT DISTINCT timelaps FROM survey_by_mode WHERE timelaps != 'ALL')
