checked AS (
    SELECT *, COALESCE(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' THEN value END AS obj FROM invoice_messages
),
parsed AS (
    SELECT "partition", "offset", "timestamp" AS arrival,
        CASE WHEN is_object THEN json_transform(obj,
            '{"invoice_no":"VARCHAR","country":"VARCHAR","timestamp":"VARCHAR","type":"VARCHAR",
              "items":[{"SKU":"VARCHAR","title":"VARCHAR","unit_price":"DECIMAL(18,4)","quantity":"INTEGER"}]}') END AS j
    FROM checked
),
invoices AS (
    SELECT "partition", "offset", arrival, j.invoice_no AS invoice_no, j.country AS country,
        CASE WHEN regexp_full_match(j."timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_STRPTIME(j."timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
        j.type AS type, j.items AS items
    FROM parsed
),
summary AS (
    SELECT "partition", "offset", arrival, invoice_no, country, "timestamp",
        CASE WHEN items IS NULL OR len([x FOR x IN items IF x.quantity IS NULL OR x.unit_price IS NULL]) > 0 THEN NULL
             ELSE CAST(COALESCE(list_sum([x.quantity * x.unit_price FOR x IN items]), 0)
                       * (CASE WHEN type = 'ORDER' THEN 1 ELSE -1 END) AS DECIMAL(28,4)) END AS total_cost,
        CASE WHEN items IS NULL OR len([x FOR x IN items IF x.quantity IS NULL]) > 0 THEN NULL
             ELSE CAST(COALESCE(list_sum([x.quantity FOR x IN items]), 0) AS INTEGER) END AS total_items,
        CASE WHEN type = 'ORDER' THEN 1 ELSE 0 END AS is_order,
        CASE WHEN type = 'RETURN' THEN 1 ELSE 0 END AS is_return,
        type, items
    FROM invoices
),
deduplicated AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY arrival, "partition", "offset") AS rn
        FROM summary WHERE invoice_no IS NOT NULL) WHERE rn = 1
),
kpi_time AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, count(invoice_no) AS OPM,
        sum(total_cost) AS sales, count(total_cost) AS costs, sum(is_return) AS returns, count(*) AS n
    FROM summary WHERE "timestamp" IS NOT NULL GROUP BY 1
)
