-- Orders whose last state reported by an app contradicts their own status or driver.
WITH reports AS (
    SELECT json_extract_string(attributes, '$.order_id') AS order_name, json_extract_string(attributes, '$.state') AS state,
           event_timestamp, arrival_timestamp, driver_id
    FROM driver_app_events
    WHERE event_type = 'order_state_change' AND json_valid(attributes)
      AND json_type(attributes, '$.order_id') = 'VARCHAR' AND json_type(attributes, '$.state') = 'VARCHAR'
), last_reports AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY order_name ORDER BY event_timestamp DESC, arrival_timestamp DESC, driver_id DESC, state DESC) = 1
), compared AS (
    SELECT o.id AS order_id, r.state AS app_state, o.status, r.event_timestamp AS reported_at, r.driver_id AS app_driver_id, o.driver_id,
           CASE r.state WHEN 'completed' THEN o.status <> 4 WHEN 'cancelled' THEN o.status <> 5 ELSE o.status IN (4, 5) END AS status_conflict,
           o.driver_id IS DISTINCT FROM r.driver_id AS driver_conflict
    FROM last_reports r JOIN spot_orders o ON r.order_name = 'CRN' || o.id
)
SELECT * FROM compared WHERE status_conflict OR driver_conflict
