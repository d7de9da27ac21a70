SELECT atm_manufacturer, atm_status, count(*) AS transactions, count(message_code) AS with_message,
    CAST(count(message_code) AS DOUBLE) / count(*) AS message_rate
FROM atm_transactions GROUP BY atm_manufacturer, atm_status
