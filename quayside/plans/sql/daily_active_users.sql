WITH {flat_clicks}
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events, count(DISTINCT customer_id) AS users
FROM actions WHERE event_time IS NOT NULL GROUP BY 1
