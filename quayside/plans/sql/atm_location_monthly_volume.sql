WITH {atm_keys},
months_of AS (SELECT date_id, CAST(date_trunc('month', full_date_time) AS DATE) AS month FROM dim_date),
facts AS (
    SELECT l.location, t.transaction_amount, d.date_id
    FROM atm_transactions t
    LEFT JOIN dim_location l ON t.atm_location IS NOT DISTINCT FROM l.location AND t.atm_streetname IS NOT DISTINCT FROM l.streetname
        AND t.atm_street_number IS NOT DISTINCT FROM l.street_number AND t.atm_zipcode IS NOT DISTINCT FROM l.zipcode
        AND t.atm_lat IS NOT DISTINCT FROM l.lat AND t.atm_lon IS NOT DISTINCT FROM l.lon
    LEFT JOIN dim_date d ON t.year IS NOT DISTINCT FROM d.year AND t.month IS NOT DISTINCT FROM d.month
        AND t.day IS NOT DISTINCT FROM d.day AND t.hour IS NOT DISTINCT FROM d.hour AND t.weekday IS NOT DISTINCT FROM d.weekday
)
SELECT f.location, m.month, count(*) AS transactions, CAST(sum(f.transaction_amount) AS BIGINT) AS total_amount
FROM facts f LEFT JOIN months_of m USING (date_id) GROUP BY 1, 2
