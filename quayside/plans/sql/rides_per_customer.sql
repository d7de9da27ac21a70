WITH {typed_bookings}
SELECT customer_id, count(*) AS rides FROM typed GROUP BY customer_id
