WITH {invoice_summary},
lines AS (SELECT invoice_no, type, unnest(items) AS item FROM deduplicated),
sales AS (
    SELECT item.SKU AS SKU,
        CAST(sum(CASE WHEN type = 'ORDER' THEN item.quantity END) AS BIGINT) AS units_ordered,
        CAST(sum(CASE WHEN type = 'RETURN' THEN item.quantity END) AS BIGINT) AS units_returned,
        CAST(sum((CASE WHEN type = 'ORDER' THEN 1 ELSE -1 END) * item.quantity * item.unit_price) AS DECIMAL(38,4)) AS net_revenue
    FROM lines GROUP BY 1
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, SKU ASC) AS INTEGER) AS rank, SKU, net_revenue,
        units_ordered, units_returned
    FROM sales WHERE SKU IS NOT NULL AND net_revenue IS NOT NULL)
WHERE rank <= 20
