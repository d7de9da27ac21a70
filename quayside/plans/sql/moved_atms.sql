WITH {atm_keys},
moved AS (
    SELECT atm_number, atm_manufacturer, count(*) AS addresses, list_sort(list(atm_location_id)) AS location_ids
    FROM dim_atm GROUP BY 1, 2 HAVING count(*) >= 2
),
counts AS (SELECT atm_id AS atm_number, atm_manufacturer, count(*) AS transactions FROM atm_transactions GROUP BY 1, 2)
SELECT m.*, c.transactions FROM moved m LEFT JOIN counts c
    ON m.atm_number IS NOT DISTINCT FROM c.atm_number AND m.atm_manufacturer IS NOT DISTINCT FROM c.atm_manufacturer
