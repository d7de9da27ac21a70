WITH {typed_bookings}
SELECT currency_code, count(trip_fare) AS bookings, CAST(sum(trip_fare) AS DOUBLE) / count(trip_fare) AS average_fare
FROM typed GROUP BY currency_code
