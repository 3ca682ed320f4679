-- Completed trips of 2024-03-15 whose driver took at least 600 s to leave, with lateness bucket.
WITH day_orders AS (
  SELECT * FROM spot_orders
  WHERE order_type = 0 AND deleted_at IS NULL
    AND ((pickup_time >= 1710460800 AND pickup_time < 1710547200)
         OR (trip_ended_time >= 1710460800 AND trip_ended_time < 1710547200))
    AND geo_region_id IN (SELECT id FROM geo_regions)),
completed AS (
  SELECT * FROM day_orders
  WHERE id IN (SELECT order_id FROM completions WHERE order_date = DATE '2024-03-15'))
SELECT id AS order_id, geo_region_id,
       trip_start_entry_timestamp - pickup_time AS late_seconds,
       CASE WHEN trip_start_entry_timestamp - pickup_time >= 0 AND trip_start_entry_timestamp - pickup_time < 900 THEN '0_15'
            WHEN trip_start_entry_timestamp - pickup_time >= 900 AND trip_start_entry_timestamp - pickup_time < 1800 THEN '15_30'
            WHEN trip_start_entry_timestamp - pickup_time >= 1800 AND trip_start_entry_timestamp - pickup_time < 3600 THEN '30_60'
            WHEN trip_start_entry_timestamp - pickup_time >= 3600 AND trip_start_entry_timestamp - pickup_time < 31536000 THEN '1_hour'
       END AS bucket
FROM completed
WHERE accept_vicinity_timestamp - trip_accepted_time >= 600
