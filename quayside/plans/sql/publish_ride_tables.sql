SELECT 'clickstream' AS table_name, count(*) AS row_count FROM click_messages
UNION ALL SELECT 'bookings', count(DISTINCT booking_id) FROM bookings
UNION ALL SELECT 'daily_bookings', count(*) FROM (
    SELECT DISTINCT CAST(CASE WHEN regexp_full_match(regexp_replace(pickup_timestamp, '^\s+|\s+$', '', 'g'),
                                                      '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                              THEN TRY_STRPTIME(regexp_replace(pickup_timestamp, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS DATE)
    FROM bookings)
