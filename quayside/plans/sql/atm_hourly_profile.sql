SELECT weekday, hour, count(*) AS transactions, CAST(sum(transaction_amount) AS BIGINT) AS total_amount
FROM atm_transactions GROUP BY weekday, hour
