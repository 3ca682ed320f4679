-- Per (driver, session) over distinct event rows: span, counts and whether a stop was seen.
WITH d AS (SELECT DISTINCT * FROM driver_app_events WHERE session_id IS NOT NULL)
SELECT driver_id, session_id, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       count(*) AS events, count(DISTINCT event_type) AS event_types,
       CAST(floor((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000) AS BIGINT)
         AS duration_seconds,
       bool_or(event_type = '_session.stop') AS has_stop
FROM d
GROUP BY driver_id, session_id
