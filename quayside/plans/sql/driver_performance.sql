WITH {typed_bookings}
SELECT driver_id, count(*) AS rides, count(rating_by_customer) AS rated_rides,
    CAST(sum(rating_by_customer) AS DOUBLE) / count(rating_by_customer) AS average_rating,
    count(*) FILTER (WHERE rating_by_customer < 2) AS low_rated_rides, CAST(sum(tip_amount) AS DECIMAL(22,2)) AS total_tips,
    count(DISTINCT customer_id) AS customers
FROM typed GROUP BY driver_id
