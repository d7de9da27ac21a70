WITH {atm_keys},
per AS (
    SELECT CAST(date_trunc('month', d.full_date_time) AS DATE) AS month, t.card_type, count(*) AS transactions,
        CAST(sum(t.transaction_amount) AS BIGINT) AS total_amount
    FROM atm_transactions t
    LEFT JOIN dim_date d ON t.year IS NOT DISTINCT FROM d.year AND t.month IS NOT DISTINCT FROM d.month
        AND t.day IS NOT DISTINCT FROM d.day AND t.hour IS NOT DISTINCT FROM d.hour AND t.weekday IS NOT DISTINCT FROM d.weekday
    GROUP BY 1, 2
)
SELECT month, card_type, transactions, total_amount,
    CAST(transactions AS DOUBLE) / sum(transactions) OVER (PARTITION BY month) AS transaction_share,
    CAST(total_amount AS DOUBLE) / sum(total_amount) OVER (PARTITION BY month) AS amount_share
FROM per
