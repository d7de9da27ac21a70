WITH {typed_bookings}
SELECT CAST(isodow(trip_date) AS INTEGER) AS weekday, CAST(hour(pickup_timestamp) AS INTEGER) AS hour, count(*) AS bookings,
    CAST(sum(trip_fare) AS DOUBLE) / count(trip_fare) AS average_fare
FROM typed WHERE pickup_timestamp IS NOT NULL GROUP BY 1, 2
