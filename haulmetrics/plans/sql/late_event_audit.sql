-- Per arrival day and event type: rows, late (> 1 h) and early arrivals, worst delay in seconds.
SELECT CAST(arrival_timestamp AS DATE) AS arrival_date, event_type, count(*) AS "rows",
       count(*) FILTER (WHERE epoch_us(arrival_timestamp) - epoch_us(event_timestamp) > 3600000000) AS late_rows,
       count(*) FILTER (WHERE arrival_timestamp < event_timestamp) AS early_rows,
       CAST(floor(max(epoch_us(arrival_timestamp) - epoch_us(event_timestamp)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM driver_app_events
GROUP BY ALL
