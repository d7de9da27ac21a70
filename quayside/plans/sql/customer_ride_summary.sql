WITH {typed_bookings}
SELECT customer_id, count(*) AS rides, count(DISTINCT driver_id) AS drivers,
    CAST(sum(trip_fare) AS DECIMAL(22,2)) AS total_fare, CAST(sum(tip_amount) AS DECIMAL(22,2)) AS total_tips,
    CAST(sum(rating_by_customer) AS DOUBLE) / count(rating_by_customer) AS average_rating_given, min(pickup_timestamp) AS first_pickup, max(pickup_timestamp) AS last_pickup
FROM typed GROUP BY customer_id
