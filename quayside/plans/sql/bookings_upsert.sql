WITH snapshot AS (
    SELECT * EXCLUDE (rn), CAST(NULL AS BIGINT) AS last_change_seq FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id) AS rn FROM bookings) WHERE rn = 1
),
latest AS (
    SELECT * EXCLUDE (rn, change_seq, updated_at), change_seq AS last_change_seq FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY change_seq DESC) AS rn FROM booking_updates) WHERE rn = 1
)
SELECT * FROM latest
UNION ALL
SELECT s.* FROM snapshot s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.booking_id = s.booking_id)
