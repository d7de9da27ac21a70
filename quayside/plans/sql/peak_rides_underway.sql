WITH {typed_bookings},
rides AS (SELECT pickup_timestamp AS p, drop_timestamp AS d FROM typed WHERE drop_timestamp > pickup_timestamp),
moments AS (SELECT p AS m FROM rides UNION SELECT date_trunc('day', d) FROM rides WHERE date_trunc('day', d) > p
            UNION SELECT unnest(generate_series(date_trunc('day', p) + INTERVAL 1 DAY, d, INTERVAL 1 DAY)) FROM rides),
counts AS (SELECT m, count(*) AS underway FROM moments JOIN rides ON p <= m AND m < d GROUP BY m)
SELECT CAST(m AS DATE) AS ride_date, underway AS peak_rides, m AS peak_start FROM counts
QUALIFY row_number() OVER (PARTITION BY CAST(m AS DATE) ORDER BY underway DESC, m) = 1
