WITH accepted AS (
    SELECT id, driver_id, make_timestamp(trip_accepted_time * 1000000) AS accepted_at
    FROM spot_orders
    WHERE order_type = 0 AND deleted_at IS NULL AND driver_id IS NOT NULL AND trip_accepted_time IS NOT NULL
), reports AS (
    SELECT driver_id, event_timestamp, arrival_timestamp, application_version_name AS version,
           CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.is_online') END AS state
    FROM driver_app_events
), versions AS (
    SELECT a.id, arg_max({'v': r.version, 't': r.event_timestamp}, (r.event_timestamp, r.arrival_timestamp, r.version)) AS last
    FROM accepted a JOIN reports r ON r.driver_id = a.driver_id AND r.event_timestamp <= a.accepted_at
    WHERE r.version IS NOT NULL GROUP BY a.id
), states AS (
    SELECT a.id, arg_max({'v': r.state, 't': r.event_timestamp}, (r.event_timestamp, r.arrival_timestamp, r.state = 'false')) AS last
    FROM accepted a JOIN reports r ON r.driver_id = a.driver_id AND r.event_timestamp <= a.accepted_at
    WHERE r.state IN ('true', 'false') GROUP BY a.id
)
SELECT a.id AS order_id, a.driver_id, v.last.v AS app_version, v.last.t AS version_seen_at, s.last.v = 'true' AS is_online,
       s.last.t AS online_seen_at
FROM accepted a LEFT JOIN versions v USING (id) LEFT JOIN states s USING (id)
