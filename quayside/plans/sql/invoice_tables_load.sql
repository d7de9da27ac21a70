WITH {invoice_summary},
lines AS (SELECT invoice_no, type, unnest(items) AS item, generate_subscripts(items, 1) AS line_no FROM deduplicated)
SELECT invoice_no, CAST(line_no AS INTEGER) AS line_no, item.SKU AS SKU, item.title AS title, item.unit_price AS unit_price, item.quantity AS quantity,
    CAST((CASE WHEN type = 'ORDER' THEN 1 ELSE -1 END) * item.quantity * item.unit_price AS DECIMAL(28,4)) AS line_amount
FROM lines
