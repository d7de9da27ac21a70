WITH {invoice_summary},
ordered AS (
    SELECT "partition", "offset", invoice_no, "timestamp" AS event_time,
        max("timestamp") OVER (ORDER BY arrival, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM summary WHERE "timestamp" IS NOT NULL
)
SELECT "partition", "offset", invoice_no, event_time, CAST(epoch(seen) - epoch(event_time) AS BIGINT) AS lateness_seconds
FROM ordered WHERE seen - event_time > INTERVAL 1 MINUTE
