checked AS (
    SELECT *, COALESCE(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' THEN value END AS obj FROM click_messages
),
flat AS (
    SELECT topic, "partition", "offset", "timestamp" AS arrival, "key", value, is_object,
        CASE WHEN is_object THEN TRY_CAST(json_extract_string(obj, '$.customer_id') AS INTEGER) END AS customer_id,
        CASE WHEN is_object THEN json_extract_string(obj, '$.app_version') END AS app_version,
        CASE WHEN is_object THEN COALESCE(json_extract_string(obj, '$.OS_version'), json_extract_string(obj, '$.os_version')) END AS OS_version,
        CASE WHEN is_object THEN TRY_CAST(json_extract_string(obj, '$.lat') AS FLOAT) END AS lat,
        CASE WHEN is_object THEN TRY_CAST(json_extract_string(obj, '$.lon') AS FLOAT) END AS lon,
        CASE WHEN is_object THEN json_extract_string(obj, '$.page_id') END AS page_id,
        CASE WHEN is_object THEN json_extract_string(obj, '$.button_id') END AS button_id,
        CASE WHEN is_object THEN json_extract_string(obj, '$.is_button_click') END AS is_button_click,
        CASE WHEN is_object THEN json_extract_string(obj, '$.is_page_view') END AS is_page_view,
        CASE WHEN is_object THEN json_extract_string(obj, '$.is_scroll_up') END AS is_scroll_up,
        CASE WHEN is_object THEN json_extract_string(obj, '$.is_scroll_down') END AS is_scroll_down,
        CASE WHEN is_object THEN substr(COALESCE(json_extract_string(obj, '$.timestamp'),
                                                 json_extract_string(obj, ['timestamp' || chr(10)])[1]), 1, 19) END AS "timestamp"
    FROM checked
),
actions AS (
    SELECT *,
        COALESCE(page_id = 'e7bc5fb2-1231-11eb-adc1-0242ac120002'
                 AND lower(regexp_replace(is_page_view, '^\s+|\s+$', '', 'g')) = 'yes', false) AS is_visit,
        COALESCE(button_id = 'fcba68aa-1231-11eb-adc1-0242ac120002'
                 AND lower(regexp_replace(is_button_click, '^\s+|\s+$', '', 'g')) = 'yes', false) AS is_press,
        CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_STRPTIME(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM flat
)
