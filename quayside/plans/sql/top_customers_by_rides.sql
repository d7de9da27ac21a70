WITH {typed_bookings},
per AS (SELECT customer_id, count(*) AS rides FROM typed WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY rides DESC, customer_id ASC) AS INTEGER) AS rank, customer_id, rides FROM per)
WHERE rank <= 20
