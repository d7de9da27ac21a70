WITH {typed_bookings}
SELECT currency_code, CAST(date_trunc('month', trip_date) AS DATE) AS month, count(*) AS bookings,
    CAST(sum(trip_fare) AS DECIMAL(22,2)) AS total_fare, CAST(sum(tip_amount) AS DECIMAL(22,2)) AS total_tips,
    CAST(sum(trip_fare) AS DOUBLE) / count(trip_fare) AS average_fare
FROM typed WHERE pickup_timestamp IS NOT NULL GROUP BY 1, 2
