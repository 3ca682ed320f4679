-- Devices whose events arrive before they happen: skewed rows, worst skew, drivers, agreed platform.
SELECT client_id,
       count(*) FILTER (WHERE arrival_timestamp < event_timestamp) AS skewed_rows,
       CAST(floor(max(CASE WHEN arrival_timestamp < event_timestamp
                           THEN epoch_us(event_timestamp) - epoch_us(arrival_timestamp) END) / 1000000) AS BIGINT)
         AS max_skew_seconds,
       count(DISTINCT driver_id) AS drivers,
       CASE WHEN count(DISTINCT CASE WHEN arrival_timestamp < event_timestamp
                                     THEN upper(trim(device_platform_name)) END) = 1
             AND count(*) FILTER (WHERE arrival_timestamp < event_timestamp AND device_platform_name IS NULL) = 0
            THEN max(CASE WHEN arrival_timestamp < event_timestamp THEN upper(trim(device_platform_name)) END)
       END AS platform
FROM driver_app_events
GROUP BY client_id
HAVING count(*) FILTER (WHERE arrival_timestamp < event_timestamp) > 0
