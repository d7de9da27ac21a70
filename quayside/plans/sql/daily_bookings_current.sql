WITH snapshot AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY booking_id) AS rn FROM bookings) WHERE rn = 1
),
latest AS (
    SELECT * EXCLUDE (rn, change_seq, updated_at) FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY change_seq DESC) AS rn FROM booking_updates) WHERE rn = 1
),
merged AS (
    SELECT * FROM latest UNION ALL
    SELECT s.* FROM snapshot s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.booking_id = s.booking_id)
),
parsed AS (
    SELECT regexp_replace(pickup_timestamp, '^\s+|\s+$', '', 'g') AS p FROM merged
)
SELECT CAST(CASE WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN TRY_STRPTIME(p, '%Y-%m-%d %H:%M:%S') END AS DATE) AS trip_date,
       count(*) AS total_bookings
FROM parsed GROUP BY 1
