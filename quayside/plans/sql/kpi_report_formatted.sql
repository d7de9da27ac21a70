WITH {invoice_summary}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, OPM,
    format('{:,.2f}', CAST(sales AS DOUBLE)) AS total_sale_volume,
    format('{:,.2f}', CAST(sales AS DOUBLE) / costs) AS average_transaction_size,
    format('{:,.2f}', CAST(returns AS DOUBLE) / n) AS rate_of_return
FROM kpi_time
