-- Final state of the online-state stream: each driver's latest reported state (false wins ties).
WITH r AS (
  SELECT driver_id, event_timestamp, arrival_timestamp, json_extract_string(attributes, '$.is_online') AS state
  FROM driver_app_events WHERE json_valid(attributes)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id
                               ORDER BY event_timestamp DESC, arrival_timestamp DESC, (state = 'false') DESC) AS rn
  FROM r WHERE state IN ('true', 'false'))
SELECT driver_id, event_timestamp AS last_seen, state = 'true' AS is_online FROM ranked WHERE rn = 1
