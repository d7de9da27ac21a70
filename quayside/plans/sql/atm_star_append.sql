WITH months(name, num) AS (
    VALUES ('january', 1), ('february', 2), ('march', 3), ('april', 4), ('may', 5), ('june', 6), ('july', 7),
           ('august', 8), ('september', 9), ('october', 10), ('november', 11), ('december', 12),
           ('jan', 1), ('feb', 2), ('mar', 3), ('apr', 4), ('jun', 6), ('jul', 7), ('aug', 8), ('sep', 9),
           ('oct', 10), ('nov', 11), ('dec', 12)
),
extract AS (
    SELECT t.*, CASE WHEN m.num <= 6 THEN 1 ELSE 2 END AS load FROM atm_transactions t LEFT JOIN months m ON m.name = lower(t.month)
),
dim_location AS (
    SELECT row_number() OVER (ORDER BY load, location NULLS FIRST, streetname NULLS FIRST, street_number NULLS FIRST,
                                       zipcode NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS location_id, *
    FROM (SELECT atm_location AS location, atm_streetname AS streetname, atm_street_number AS street_number,
                 atm_zipcode AS zipcode, atm_lat AS lat, atm_lon AS lon, min(load) AS load FROM extract GROUP BY ALL)
),
dim_card_type AS (
    SELECT row_number() OVER (ORDER BY load, card_type NULLS FIRST) AS card_type_id, card_type
    FROM (SELECT card_type, min(load) AS load FROM extract GROUP BY ALL)
),
hours AS (
    SELECT h.*, TRY_STRPTIME(printf('%04d-%02d-%02d %02d:00:00', h.year, m.num, h.day, h.hour), '%Y-%m-%d %H:%M:%S') AS full_date_time
    FROM (SELECT year, month, day, hour, weekday, min(load) AS load FROM extract GROUP BY ALL) h
    LEFT JOIN months m ON m.name = lower(h.month)
),
dim_date AS (
    SELECT row_number() OVER (ORDER BY load, year NULLS FIRST, full_date_time NULLS FIRST, month NULLS FIRST, day NULLS FIRST,
                                       hour NULLS FIRST, weekday NULLS FIRST) AS date_id,
           full_date_time, year, month, day, hour, weekday
    FROM hours
),
atm_rows AS (
    SELECT a.atm_id AS atm_number, a.atm_manufacturer, l.location_id AS atm_location_id, min(a.load) AS load
    FROM extract a
    JOIN dim_location l ON a.atm_location IS NOT DISTINCT FROM l.location AND a.atm_streetname IS NOT DISTINCT FROM l.streetname
        AND a.atm_street_number IS NOT DISTINCT FROM l.street_number AND a.atm_zipcode IS NOT DISTINCT FROM l.zipcode
        AND a.atm_lat IS NOT DISTINCT FROM l.lat AND a.atm_lon IS NOT DISTINCT FROM l.lon
    GROUP BY ALL
),
dim_atm AS (
    SELECT row_number() OVER (ORDER BY load, atm_number NULLS FIRST, atm_manufacturer NULLS FIRST, atm_location_id NULLS FIRST) AS atm_id,
           atm_number, atm_manufacturer, atm_location_id
    FROM atm_rows
),
keyed AS (
    SELECT a.atm_id AS atm_id, l.location_id AS weather_loc_id, d.date_id, c.card_type_id,
        t.atm_status, t.currency, t.service, t.transaction_amount, t.message_code, t.message_text, t.rain_3h,
        t.clouds_all, t.weather_id, t.weather_main, t.weather_description, t.load
    FROM extract t
    LEFT JOIN dim_location l ON t.atm_location IS NOT DISTINCT FROM l.location AND t.atm_streetname IS NOT DISTINCT FROM l.streetname
        AND t.atm_street_number IS NOT DISTINCT FROM l.street_number AND t.atm_zipcode IS NOT DISTINCT FROM l.zipcode
        AND t.atm_lat IS NOT DISTINCT FROM l.lat AND t.atm_lon IS NOT DISTINCT FROM l.lon
    LEFT JOIN dim_atm a ON t.atm_id IS NOT DISTINCT FROM a.atm_number AND t.atm_manufacturer IS NOT DISTINCT FROM a.atm_manufacturer
        AND l.location_id IS NOT DISTINCT FROM a.atm_location_id
    LEFT JOIN dim_date d ON t.year IS NOT DISTINCT FROM d.year AND t.month IS NOT DISTINCT FROM d.month
        AND t.day IS NOT DISTINCT FROM d.day AND t.hour IS NOT DISTINCT FROM d.hour AND t.weekday IS NOT DISTINCT FROM d.weekday
    LEFT JOIN dim_card_type c ON t.card_type IS NOT DISTINCT FROM c.card_type
)
SELECT row_number() OVER (ORDER BY load, card_type_id NULLS FIRST, date_id NULLS FIRST, atm_id NULLS FIRST, weather_loc_id NULLS FIRST,
        atm_status NULLS FIRST, currency NULLS FIRST, service NULLS FIRST, transaction_amount NULLS FIRST,
        message_code NULLS FIRST, message_text NULLS FIRST, rain_3h NULLS FIRST, clouds_all NULLS FIRST,
        weather_id NULLS FIRST, weather_main NULLS FIRST, weather_description NULLS FIRST) AS trans_id, * EXCLUDE (load)
FROM keyed
