-- uses: crawled_records
SELECT record ->> 'id' AS id, record ->> 'gtfsId' AS gtfsid, record ->> 'shortName' AS shortname,
    record ->> 'longName' AS longname, record ->> 'color' AS color,
    record ->> 'textColor' AS textcolor, record ->> 'mode' AS mode, record ->> 'type' AS type
FROM crawled_records WHERE endpoint = 'lines'
