WITH {typed_bookings}
SELECT customer_id, count(DISTINCT driver_id) AS drivers FROM typed GROUP BY customer_id
