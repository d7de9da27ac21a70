WITH {flat_clicks}
SELECT lower(regexp_replace(OS_version, '^\s+|\s+$', '', 'g')) AS os, count(DISTINCT customer_id) AS users
FROM flat WHERE customer_id IS NOT NULL GROUP BY 1
