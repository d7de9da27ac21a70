WITH {invoice_summary},
bought AS (
    SELECT DISTINCT invoice_no, item.SKU AS sku FROM (
        SELECT invoice_no, unnest(items) AS item FROM deduplicated WHERE type = 'ORDER') WHERE item.SKU IS NOT NULL
),
sold AS (SELECT sku, count(*) AS invoices FROM bought GROUP BY 1),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS invoices
    FROM bought a JOIN bought b ON a.invoice_no = b.invoice_no AND a.sku < b.sku GROUP BY 1, 2
)
SELECT sku_a, sku_b, p.invoices, a.invoices AS invoices_a, b.invoices AS invoices_b,
    p.invoices * (SELECT count(DISTINCT invoice_no) FROM bought)::DOUBLE / (a.invoices::DOUBLE * b.invoices) AS lift
FROM pairs p JOIN sold a ON a.sku = sku_a JOIN sold b ON b.sku = sku_b
