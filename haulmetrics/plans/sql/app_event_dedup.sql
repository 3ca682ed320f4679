-- One row per distinct app event row (nulls equal) with the number of copies delivered.
SELECT event_type, event_timestamp, arrival_timestamp, event_version, application_version_name,
       application_version_code, client_id, device_make, device_model, device_platform_name, session_id,
       session_start_timestamp, session_stop_timestamp, driver_id, upload_tag, attributes, metrics,
       count(*) AS copies
FROM driver_app_events
GROUP BY ALL
