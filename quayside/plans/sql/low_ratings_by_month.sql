WITH {typed_bookings}
SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, count(*) AS low_rated_bookings
FROM typed WHERE rating_by_customer < 2 GROUP BY 1
