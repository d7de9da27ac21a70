WITH {typed_bookings}
SELECT trip_date, CAST(sum(tip_amount) AS DECIMAL(22,2)) AS total_tips FROM typed GROUP BY trip_date
