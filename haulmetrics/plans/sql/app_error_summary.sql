-- Daily distinct API error rows per error code and app version, drivers and highest retry count.
WITH d AS (SELECT DISTINCT * FROM driver_app_events WHERE event_type = 'api_error'),
a AS (
  SELECT CAST(event_timestamp AS DATE) AS event_date,
         CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.error_code') END AS error_code,
         application_version_name, driver_id,
         TRY_CAST(CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.retry_count') END AS BIGINT)
           AS retry
  FROM d)
SELECT event_date, error_code, application_version_name, count(*) AS errors, count(DISTINCT driver_id) AS drivers,
       max(retry) AS max_retry
FROM a
GROUP BY event_date, error_code, application_version_name
