WITH {invoice_summary},
per_country AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, country,
        count(invoice_no) AS opm, sum(total_cost) AS sales, sum(is_return) AS ret
    FROM summary WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
),
summed AS (
    SELECT window_start, sum(opm) AS opm_countries, sum(sales) AS sales_countries, sum(ret) AS returns_countries
    FROM per_country GROUP BY 1
)
SELECT k.window_start, k.OPM AS opm_global, CAST(s.opm_countries AS BIGINT) AS opm_countries,
    CAST(k.sales AS DOUBLE) AS sales_global, CAST(s.sales_countries AS DOUBLE) AS sales_countries,
    CAST(k.returns AS BIGINT) AS returns_global, CAST(s.returns_countries AS BIGINT) AS returns_countries,
    (k.OPM = s.opm_countries AND k.returns = s.returns_countries AND k.sales IS NOT DISTINCT FROM s.sales_countries) AS passed
FROM kpi_time k JOIN summed s USING (window_start)
