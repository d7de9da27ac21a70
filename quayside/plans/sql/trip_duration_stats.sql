WITH {typed_bookings}
SELECT trip_date, count(*) AS trips, CAST(sum(epoch(drop_timestamp) - epoch(pickup_timestamp)) AS DOUBLE) / count(*) / 60.0 AS average_minutes,
    max(epoch(drop_timestamp) - epoch(pickup_timestamp)) / 60.0 AS max_minutes
FROM typed WHERE pickup_timestamp IS NOT NULL AND drop_timestamp IS NOT NULL AND drop_timestamp >= pickup_timestamp
GROUP BY trip_date
