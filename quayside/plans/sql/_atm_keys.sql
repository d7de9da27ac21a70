months(name, num) AS (
    VALUES ('january', 1), ('february', 2), ('march', 3), ('april', 4), ('may', 5), ('june', 6), ('july', 7),
           ('august', 8), ('september', 9), ('october', 10), ('november', 11), ('december', 12),
           ('jan', 1), ('feb', 2), ('mar', 3), ('apr', 4), ('jun', 6), ('jul', 7), ('aug', 8), ('sep', 9),
           ('oct', 10), ('nov', 11), ('dec', 12)
),
dim_location AS (
    SELECT row_number() OVER (ORDER BY location NULLS FIRST, streetname NULLS FIRST, street_number NULLS FIRST,
                                       zipcode NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS location_id, *
    FROM (SELECT DISTINCT atm_location AS location, atm_streetname AS streetname, atm_street_number AS street_number,
                 atm_zipcode AS zipcode, atm_lat AS lat, atm_lon AS lon FROM atm_transactions)
),
dim_card_type AS (
    SELECT row_number() OVER (ORDER BY card_type NULLS FIRST) AS card_type_id, card_type
    FROM (SELECT DISTINCT card_type FROM atm_transactions)
),
hours AS (
    SELECT h.*, TRY_STRPTIME(printf('%04d-%02d-%02d %02d:00:00', h.year, m.num, h.day, h.hour), '%Y-%m-%d %H:%M:%S') AS full_date_time
    FROM (SELECT DISTINCT year, month, day, hour, weekday FROM atm_transactions) h
    LEFT JOIN months m ON m.name = lower(h.month)
),
dim_date AS (
    SELECT row_number() OVER (ORDER BY year NULLS FIRST, full_date_time NULLS FIRST, month NULLS FIRST, day NULLS FIRST,
                                       hour NULLS FIRST, weekday NULLS FIRST) AS date_id,
           full_date_time, year, month, day, hour, weekday
    FROM hours
),
atm_rows AS (
    SELECT DISTINCT a.atm_id AS atm_number, a.atm_manufacturer, l.location_id AS atm_location_id
    FROM (SELECT DISTINCT atm_id, atm_manufacturer, atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon
          FROM atm_transactions) a
    JOIN dim_location l ON a.atm_location IS NOT DISTINCT FROM l.location AND a.atm_streetname IS NOT DISTINCT FROM l.streetname
        AND a.atm_street_number IS NOT DISTINCT FROM l.street_number AND a.atm_zipcode IS NOT DISTINCT FROM l.zipcode
        AND a.atm_lat IS NOT DISTINCT FROM l.lat AND a.atm_lon IS NOT DISTINCT FROM l.lon
),
dim_atm AS (
    SELECT row_number() OVER (ORDER BY atm_number NULLS FIRST, atm_manufacturer NULLS FIRST, atm_location_id NULLS FIRST) AS atm_id,
           atm_number, atm_manufacturer, atm_location_id
    FROM atm_rows
)
