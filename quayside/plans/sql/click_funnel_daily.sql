WITH {flat_clicks}
SELECT CAST(event_time AS DATE) AS event_date,
    count(*) FILTER (WHERE lower(regexp_replace(is_page_view, '^\s+|\s+$', '', 'g')) = 'yes') AS page_views,
    count(*) FILTER (WHERE is_visit) AS visits, count(*) FILTER (WHERE is_press) AS presses,
    count(DISTINCT CASE WHEN is_press THEN customer_id END) AS pressing_customers,
    CASE WHEN count(*) FILTER (WHERE is_visit) > 0
         THEN CAST(count(*) FILTER (WHERE is_press) AS DOUBLE) / count(*) FILTER (WHERE is_visit) END AS conversion_ratio
FROM actions WHERE event_time IS NOT NULL GROUP BY 1
