-- Orders of 2024-03-15 (UTC) with the fourteen report columns.
SELECT id, geo_region_id, status, trip_ended_time, cancel_reason_id, source, fos_id,
       customer_fare_without_previous_due, driver_id, accept_vicinity_timestamp, trip_accepted_time,
       trip_start_entry_timestamp, pickup_time, customer_id
FROM spot_orders
WHERE order_type = 0 AND deleted_at IS NULL
  AND ((pickup_time >= 1710460800 AND pickup_time < 1710547200)
       OR (trip_ended_time >= 1710460800 AND trip_ended_time < 1710547200))
