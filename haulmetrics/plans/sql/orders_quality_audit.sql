-- Rows of spot_orders breaking each booking rule, and their share of all rows.
SELECT 'null_region' AS rule, count(*) FILTER (WHERE geo_region_id IS NULL) AS violations,
       CAST(count(*) FILTER (WHERE geo_region_id IS NULL) AS DOUBLE) / count(*) AS share
FROM spot_orders
UNION ALL
SELECT 'unknown_region' AS rule, count(*) FILTER (WHERE geo_region_id IS NOT NULL AND geo_region_id NOT IN (SELECT id FROM geo_regions)) AS violations,
       CAST(count(*) FILTER (WHERE geo_region_id IS NOT NULL AND geo_region_id NOT IN (SELECT id FROM geo_regions)) AS DOUBLE) / count(*) AS share
FROM spot_orders
UNION ALL
SELECT 'completed_no_driver' AS rule, count(*) FILTER (WHERE status = 4 AND driver_id IS NULL) AS violations,
       CAST(count(*) FILTER (WHERE status = 4 AND driver_id IS NULL) AS DOUBLE) / count(*) AS share
FROM spot_orders
UNION ALL
SELECT 'completed_no_end' AS rule, count(*) FILTER (WHERE status = 4 AND trip_ended_time IS NULL) AS violations,
       CAST(count(*) FILTER (WHERE status = 4 AND trip_ended_time IS NULL) AS DOUBLE) / count(*) AS share
FROM spot_orders
UNION ALL
SELECT 'end_before_pickup' AS rule, count(*) FILTER (WHERE trip_ended_time < pickup_time) AS violations,
       CAST(count(*) FILTER (WHERE trip_ended_time < pickup_time) AS DOUBLE) / count(*) AS share
FROM spot_orders
UNION ALL
SELECT 'completed_no_fare' AS rule, count(*) FILTER (WHERE status = 4 AND customer_fare_without_previous_due IS NULL) AS violations,
       CAST(count(*) FILTER (WHERE status = 4 AND customer_fare_without_previous_due IS NULL) AS DOUBLE) / count(*) AS share
FROM spot_orders
UNION ALL
SELECT 'arrival_over_year' AS rule, count(*) FILTER (WHERE trip_start_entry_timestamp - pickup_time >= 31536000) AS violations,
       CAST(count(*) FILTER (WHERE trip_start_entry_timestamp - pickup_time >= 31536000) AS DOUBLE) / count(*) AS share
FROM spot_orders
UNION ALL
SELECT 'address_over_limit' AS rule, count(*) FILTER (WHERE length(from_address) > 1023) AS violations,
       CAST(count(*) FILTER (WHERE length(from_address) > 1023) AS DOUBLE) / count(*) AS share
FROM spot_orders
UNION ALL
SELECT 'rebook_missing' AS rule, count(*) FILTER (WHERE reference_order_id IS NOT NULL AND reference_order_id NOT IN (SELECT id FROM spot_orders)) AS violations,
       CAST(count(*) FILTER (WHERE reference_order_id IS NOT NULL AND reference_order_id NOT IN (SELECT id FROM spot_orders)) AS DOUBLE) / count(*) AS share
FROM spot_orders
