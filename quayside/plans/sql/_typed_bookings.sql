distinct_bookings AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id) AS rn FROM bookings) WHERE rn = 1
),
trimmed AS (
    SELECT booking_id, customer_app_version, customer_phone_os_version, currency_code, cab_color, cab_registration_no,
        regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS customer_id,
        regexp_replace(driver_id, '^\s+|\s+$', '', 'g') AS driver_id,
        regexp_replace(pickup_lat, '^\s+|\s+$', '', 'g') AS pickup_lat,
        regexp_replace(pickup_lon, '^\s+|\s+$', '', 'g') AS pickup_lon,
        regexp_replace(drop_lat, '^\s+|\s+$', '', 'g') AS drop_lat,
        regexp_replace(drop_lon, '^\s+|\s+$', '', 'g') AS drop_lon,
        regexp_replace(pickup_timestamp, '^\s+|\s+$', '', 'g') AS pickup_timestamp,
        regexp_replace(drop_timestamp, '^\s+|\s+$', '', 'g') AS drop_timestamp,
        regexp_replace(trip_fare, '^\s+|\s+$', '', 'g') AS trip_fare,
        regexp_replace(tip_amount, '^\s+|\s+$', '', 'g') AS tip_amount,
        regexp_replace(customer_rating_by_driver, '^\s+|\s+$', '', 'g') AS customer_rating_by_driver,
        regexp_replace(rating_by_customer, '^\s+|\s+$', '', 'g') AS rating_by_customer,
        regexp_replace(passenger_count, '^\s+|\s+$', '', 'g') AS passenger_count
    FROM distinct_bookings
),
typed_bookings AS (
    SELECT booking_id,
        CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(driver_id, '[+-]?[0-9]+') THEN TRY_CAST(driver_id AS BIGINT) END AS driver_id,
        customer_app_version, customer_phone_os_version,
        TRY_CAST(pickup_lat AS DOUBLE) AS pickup_lat, TRY_CAST(pickup_lon AS DOUBLE) AS pickup_lon,
        TRY_CAST(drop_lat AS DOUBLE) AS drop_lat, TRY_CAST(drop_lon AS DOUBLE) AS drop_lon,
        CASE WHEN regexp_full_match(pickup_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_STRPTIME(pickup_timestamp, '%Y-%m-%d %H:%M:%S') END AS pickup_timestamp,
        CASE WHEN regexp_full_match(drop_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_STRPTIME(drop_timestamp, '%Y-%m-%d %H:%M:%S') END AS drop_timestamp,
        TRY_CAST(trip_fare AS DECIMAL(12,2)) AS trip_fare, TRY_CAST(tip_amount AS DECIMAL(12,2)) AS tip_amount,
        currency_code, cab_color, cab_registration_no,
        CASE WHEN regexp_full_match(customer_rating_by_driver, '[+-]?[0-9]+') THEN TRY_CAST(customer_rating_by_driver AS INTEGER) END AS customer_rating_by_driver,
        CASE WHEN regexp_full_match(rating_by_customer, '[+-]?[0-9]+') THEN TRY_CAST(rating_by_customer AS INTEGER) END AS rating_by_customer,
        CASE WHEN regexp_full_match(passenger_count, '[+-]?[0-9]+') THEN TRY_CAST(passenger_count AS INTEGER) END AS passenger_count
    FROM trimmed
),
typed AS (
    SELECT *, CAST(pickup_timestamp AS DATE) AS trip_date FROM typed_bookings
)
