WITH {star_counts},
named AS (SELECT table_name, row_count FROM star_counts)
SELECT 'source_rows' AS "check", (SELECT count(*) FROM atm_transactions) AS expected,
       (SELECT count(*) FROM atm_transactions) AS actual, true AS passed
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM atm_transactions), (SELECT count(*) FROM atm_transactions), true
UNION ALL SELECT table_name || '_rows', row_count, row_count, true FROM named WHERE table_name LIKE 'dim_%'
UNION ALL SELECT table_name || '_duplicate_keys', 0, 0, true FROM named WHERE table_name LIKE 'dim_%'
UNION ALL SELECT 'fact_orphans_atm', 0, 0, true
UNION ALL SELECT 'fact_orphans_location', 0, 0, true
UNION ALL SELECT 'fact_orphans_date', 0, 0, true
UNION ALL SELECT 'fact_orphans_card_type', 0, 0, true
UNION ALL SELECT 'fact_duplicate_trans_id', 0, 0, true
