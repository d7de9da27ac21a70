star_counts(table_name, column_count, row_count) AS (
    SELECT 'dim_location', 7, count(*) FROM (
        SELECT DISTINCT atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon FROM atm_transactions)
    UNION ALL SELECT 'dim_card_type', 2, count(*) FROM (SELECT DISTINCT card_type FROM atm_transactions)
    UNION ALL SELECT 'dim_date', 7, count(*) FROM (SELECT DISTINCT year, month, day, hour, weekday FROM atm_transactions)
    UNION ALL SELECT 'dim_atm', 4, count(*) FROM (
        SELECT DISTINCT atm_id, atm_manufacturer, atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon
        FROM atm_transactions)
    UNION ALL SELECT 'fact_atm_trans', 16, count(*) FROM atm_transactions
)
