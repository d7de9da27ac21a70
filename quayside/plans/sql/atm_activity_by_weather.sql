SELECT weather_main, count(*) AS transactions, CAST(sum(transaction_amount) AS BIGINT) AS total_amount,
    CAST(sum(transaction_amount) AS DOUBLE) / count(transaction_amount) AS average_amount,
    count(message_code) AS error_transactions
FROM atm_transactions GROUP BY weather_main
