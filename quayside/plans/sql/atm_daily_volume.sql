WITH {atm_keys},
rows AS (
    SELECT CAST(TRY_STRPTIME(printf('%04d-%02d-%02d %02d:00:00', t.year, m.num, t.day, t.hour), '%Y-%m-%d %H:%M:%S') AS DATE) AS day_date,
        t.card_type, t.transaction_amount
    FROM atm_transactions t LEFT JOIN months m ON m.name = lower(t.month)
)
SELECT day_date, card_type, count(*) AS transactions, CAST(sum(transaction_amount) AS BIGINT) AS total_amount
FROM rows GROUP BY 1, 2
