-- Final state of the per-minute event stream: events arriving at most two hours late.
SELECT date_trunc('minute', event_timestamp) AS window_start, event_type, count(*) AS events,
       count(DISTINCT driver_id) AS drivers
FROM driver_app_events
WHERE arrival_timestamp - event_timestamp <= INTERVAL 2 HOUR
GROUP BY ALL
