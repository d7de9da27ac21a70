WITH {typed_bookings},
rides AS (SELECT customer_id, CAST(date_trunc('month', pickup_timestamp) AS DATE) AS ride_month FROM typed
          WHERE customer_id IS NOT NULL AND pickup_timestamp IS NOT NULL),
cohorts AS (SELECT customer_id, min(ride_month) AS cohort_month FROM rides GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, ride_month, cohort_customers, count(DISTINCT customer_id) AS active_customers, count(*) AS rides,
    count(DISTINCT customer_id) / any_value(cohort_customers) AS retention
FROM rides JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, ride_month, cohort_customers
