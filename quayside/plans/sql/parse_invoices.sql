WITH {invoice_summary}
SELECT invoice_no, country, "timestamp", type, items FROM invoices
