WITH {flat_clicks},
{typed_bookings},
presses AS (
    SELECT DISTINCT customer_id, event_time FROM actions WHERE is_press AND customer_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT booking_id, t.customer_id, pickup_timestamp, p.event_time AS last_press,
    CAST(epoch(pickup_timestamp) - epoch(p.event_time) AS BIGINT) AS wait_seconds
FROM typed t ASOF LEFT JOIN presses p ON t.customer_id = p.customer_id AND t.pickup_timestamp >= p.event_time
