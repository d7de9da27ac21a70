WITH {typed_bookings},
rows AS (SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, customer_id, pickup_timestamp FROM typed
         WHERE customer_id IS NOT NULL AND pickup_timestamp IS NOT NULL),
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(pickup_timestamp)) AS DATE) AS first_month FROM rows GROUP BY customer_id)
SELECT r.month, count(*) AS rides, count(DISTINCT r.customer_id) AS customers,
    count(DISTINCT CASE WHEN f.first_month = r.month THEN r.customer_id END) AS new_customers
FROM rows r JOIN firsts f USING (customer_id) GROUP BY r.month
