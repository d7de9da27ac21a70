SELECT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", "key", value FROM (
    SELECT *, row_number() OVER (PARTITION BY "key", value ORDER BY "timestamp", "partition", "offset") AS rn
    FROM click_messages)
WHERE rn = 1
