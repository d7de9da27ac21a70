WITH {atm_keys},
hourly AS (
    SELECT t.atm_id AS atm_number, t.atm_manufacturer, d.full_date_time AS hour, l.location_id, count(*) AS transactions
    FROM atm_transactions t
    JOIN dim_location l ON t.atm_location IS NOT DISTINCT FROM l.location AND t.atm_streetname IS NOT DISTINCT FROM l.streetname
        AND t.atm_street_number IS NOT DISTINCT FROM l.street_number AND t.atm_zipcode IS NOT DISTINCT FROM l.zipcode
        AND t.atm_lat IS NOT DISTINCT FROM l.lat AND t.atm_lon IS NOT DISTINCT FROM l.lon
    JOIN dim_date d ON t.year IS NOT DISTINCT FROM d.year AND t.month IS NOT DISTINCT FROM d.month
        AND t.day IS NOT DISTINCT FROM d.day AND t.hour IS NOT DISTINCT FROM d.hour AND t.weekday IS NOT DISTINCT FROM d.weekday
    WHERE d.full_date_time IS NOT NULL
    GROUP BY ALL
),
-- Rows of one stay have the same difference between their number among all of the ATM and among those at the address.
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY atm_number, atm_manufacturer ORDER BY hour, location_id)
        - row_number() OVER (PARTITION BY atm_number, atm_manufacturer, location_id ORDER BY hour) AS island
    FROM hourly
),
stays AS (
    SELECT atm_number, atm_manufacturer, location_id, min(hour) AS valid_from, max(hour) AS last_hour, sum(transactions)::BIGINT AS transactions
    FROM numbered GROUP BY atm_number, atm_manufacturer, location_id, island
)
SELECT atm_number, atm_manufacturer, location_id, valid_from,
    lead(valid_from) OVER (PARTITION BY atm_number, atm_manufacturer ORDER BY valid_from, last_hour, location_id) AS valid_to, transactions
FROM stays
