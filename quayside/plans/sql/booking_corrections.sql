WITH versions AS (
    SELECT CAST(NULL AS BIGINT) AS change_seq, CAST(NULL AS TIMESTAMP) AS updated_at, * FROM (SELECT DISTINCT ON (booking_id) * FROM bookings)
    UNION ALL BY NAME SELECT * FROM booking_updates
),
fields AS (
    FROM versions UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (booking_id, change_seq, updated_at))))
),
steps AS (
    SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS version FROM fields
    WINDOW w AS (PARTITION BY booking_id, column_name ORDER BY change_seq NULLS FIRST)
)
SELECT booking_id, change_seq, updated_at, column_name, old_value, new_value FROM steps
WHERE version > 1 AND old_value IS DISTINCT FROM new_value
