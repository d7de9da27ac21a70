WITH per AS (
    SELECT atm_id AS atm_number, atm_manufacturer, CAST(sum(transaction_amount) AS BIGINT) AS total_amount, count(*) AS transactions
    FROM atm_transactions GROUP BY 1, 2
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, atm_number ASC NULLS LAST,
                                        atm_manufacturer ASC NULLS LAST) AS INTEGER) AS rank, * FROM per)
WHERE rank <= 10
