WITH {typed_bookings},
{flat_clicks},
rides AS (SELECT customer_id, count(*) AS rides, CAST(sum(trip_fare) AS DECIMAL(22,2)) AS total_fare
          FROM typed WHERE customer_id IS NOT NULL GROUP BY customer_id),
clicks AS (SELECT CAST(customer_id AS BIGINT) AS customer_id, count(*) FILTER (WHERE is_visit) AS visits,
                  count(*) FILTER (WHERE is_press) AS presses
           FROM actions WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(r.customer_id, c.customer_id) AS customer_id, COALESCE(r.rides, 0) AS rides, r.total_fare,
    COALESCE(c.visits, 0) AS visits, COALESCE(c.presses, 0) AS presses,
    CASE WHEN COALESCE(c.visits, 0) > 0 THEN CAST(COALESCE(c.presses, 0) AS DOUBLE) / c.visits END AS conversion_ratio,
    CASE WHEN COALESCE(c.presses, 0) > 0 THEN CAST(COALESCE(r.rides, 0) AS DOUBLE) / c.presses END AS rides_per_press
FROM rides r FULL OUTER JOIN clicks c ON r.customer_id = c.customer_id
