WITH {flat_clicks},
tagged AS (
    SELECT topic, "partition", "offset", value,
        CASE WHEN NOT is_object THEN 'not_json'
             WHEN customer_id IS NULL THEN 'bad_customer_id'
             WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason
    FROM actions
)
SELECT topic, "partition", "offset", reason, value FROM tagged WHERE reason IS NOT NULL
