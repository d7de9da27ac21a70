WITH {typed_bookings}
SELECT currency_code, CAST(sum(tip_amount) AS DECIMAL(22,2)) AS total_tips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_bookings
FROM typed GROUP BY currency_code
