WITH {flat_clicks}
SELECT customer_id, count(*) FILTER (WHERE is_visit) AS visits, count(*) FILTER (WHERE is_press) AS presses,
    CASE WHEN count(*) FILTER (WHERE is_visit) > 0
         THEN CAST(count(*) FILTER (WHERE is_press) AS DOUBLE) / count(*) FILTER (WHERE is_visit) END AS conversion_ratio
FROM actions WHERE customer_id IS NOT NULL GROUP BY customer_id
