-- The time band of each minute of the day.
SELECT unnest(range(since, until)) % 1440 AS minute, timelaps
FROM (VALUES
    (120, 405, '02H00-06H45'), (405, 525, '06H45-08H45'), (525, 690, '08H45-11H30'),
    (690, 810, '11H30-13H30'), (810, 930, '13H30-15H30'), (930, 1110, '15H30-18H30'),
    (1110, 1260, '18H30-21H00'), (1260, 1560, '21H00-02H00')
) bands(since, until, timelaps)
