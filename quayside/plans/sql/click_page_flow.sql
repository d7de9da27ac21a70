WITH checked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY "key", value ORDER BY "timestamp", "partition", "offset") AS rn
        FROM click_journeys) WHERE rn = 1
),
{flat_clicks_body},
events AS (
    SELECT customer_id, event_time, arrival, "partition", "offset", is_press, page_id,
        COALESCE(lower(regexp_replace(is_page_view, '^\s+|\s+$', '', 'g')) = 'yes', false) AS is_view
    FROM actions WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
),
gaps AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM events WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, arrival, "partition", "offset")
),
numbered AS (
    SELECT *, sum(starts) OVER w AS session_no, row_number() OVER w AS place
    FROM gaps WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, arrival, "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pressed AS (
    SELECT *, min(CASE WHEN is_press THEN place END) OVER s AS press_place, min(event_time) OVER s AS session_start
    FROM numbered WINDOW s AS (PARTITION BY customer_id, session_no)
)
SELECT customer_id, session_start, min(CASE WHEN place = press_place THEN event_time END) AS press_time,
    COALESCE(list(page_id ORDER BY place) FILTER (WHERE is_view AND page_id IS NOT NULL AND place < press_place), []) AS pages
FROM pressed WHERE press_place IS NOT NULL GROUP BY customer_id, session_start
