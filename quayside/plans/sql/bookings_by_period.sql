WITH {typed_bookings}
SELECT 'day' AS grain, trip_date AS period_start, count(*) AS total_bookings FROM typed WHERE pickup_timestamp IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', trip_date) AS DATE), count(*) FROM typed WHERE pickup_timestamp IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', trip_date) AS DATE), count(*) FROM typed WHERE pickup_timestamp IS NOT NULL GROUP BY 2
