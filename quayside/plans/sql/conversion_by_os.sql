WITH {flat_clicks}
SELECT lower(regexp_replace(OS_version, '^\s+|\s+$', '', 'g')) AS os,
    count(*) FILTER (WHERE is_visit) AS visits, count(*) FILTER (WHERE is_press) AS presses,
    count(DISTINCT customer_id) AS users,
    CASE WHEN count(*) FILTER (WHERE is_visit) > 0
         THEN CAST(count(*) FILTER (WHERE is_press) AS DOUBLE) / count(*) FILTER (WHERE is_visit) END AS conversion_ratio
FROM actions GROUP BY 1
