WITH {atm_keys},
keyed AS (
    SELECT a.atm_id AS atm_id, l.location_id AS weather_loc_id, d.date_id, c.card_type_id,
        t.atm_status, t.currency, t.service, t.transaction_amount, t.message_code, t.message_text, t.rain_3h,
        t.clouds_all, t.weather_id, t.weather_main, t.weather_description
    FROM atm_transactions t
    LEFT JOIN dim_location l ON t.atm_location IS NOT DISTINCT FROM l.location AND t.atm_streetname IS NOT DISTINCT FROM l.streetname
        AND t.atm_street_number IS NOT DISTINCT FROM l.street_number AND t.atm_zipcode IS NOT DISTINCT FROM l.zipcode
        AND t.atm_lat IS NOT DISTINCT FROM l.lat AND t.atm_lon IS NOT DISTINCT FROM l.lon
    LEFT JOIN dim_atm a ON t.atm_id IS NOT DISTINCT FROM a.atm_number AND t.atm_manufacturer IS NOT DISTINCT FROM a.atm_manufacturer
        AND l.location_id IS NOT DISTINCT FROM a.atm_location_id
    LEFT JOIN dim_date d ON t.year IS NOT DISTINCT FROM d.year AND t.month IS NOT DISTINCT FROM d.month
        AND t.day IS NOT DISTINCT FROM d.day AND t.hour IS NOT DISTINCT FROM d.hour AND t.weekday IS NOT DISTINCT FROM d.weekday
    LEFT JOIN dim_card_type c ON t.card_type IS NOT DISTINCT FROM c.card_type
)
SELECT row_number() OVER (ORDER BY card_type_id NULLS FIRST, date_id NULLS FIRST, atm_id NULLS FIRST, weather_loc_id NULLS FIRST,
        atm_status NULLS FIRST, currency NULLS FIRST, service NULLS FIRST, transaction_amount NULLS FIRST,
        message_code NULLS FIRST, message_text NULLS FIRST, rain_3h NULLS FIRST, clouds_all NULLS FIRST,
        weather_id NULLS FIRST, weather_main NULLS FIRST, weather_description NULLS FIRST) AS trans_id, *
FROM keyed
