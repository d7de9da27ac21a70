WITH {flat_clicks},
lag AS (
    SELECT CAST(arrival AS DATE) AS arrival_date,
        CAST(trunc((epoch_us(arrival) - epoch_us(CAST(event_time AS TIMESTAMP))) / 1000000.0) AS BIGINT) AS delay
    FROM actions WHERE event_time IS NOT NULL
)
SELECT arrival_date, count(*) AS messages, count(*) FILTER (WHERE delay > 60) AS late_messages, max(delay) AS max_delay_seconds
FROM lag GROUP BY 1
