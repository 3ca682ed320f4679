-- Display width of every spot_orders column: header or longest rendered value.
SELECT 'id' AS column_name, CAST(greatest(length('id'), coalesce(max(length(CAST(id AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'geo_region_id' AS column_name, CAST(greatest(length('geo_region_id'), coalesce(max(length(CAST(geo_region_id AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'customer_id' AS column_name, CAST(greatest(length('customer_id'), coalesce(max(length(CAST(customer_id AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'driver_id' AS column_name, CAST(greatest(length('driver_id'), coalesce(max(length(CAST(driver_id AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'status' AS column_name, CAST(greatest(length('status'), coalesce(max(length(CAST(status AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'order_type' AS column_name, CAST(greatest(length('order_type'), coalesce(max(length(CAST(order_type AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'source' AS column_name, CAST(greatest(length('source'), coalesce(max(length(CAST(source AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'fos_id' AS column_name, CAST(greatest(length('fos_id'), coalesce(max(length(CAST(fos_id AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'tele_agent_id' AS column_name, CAST(greatest(length('tele_agent_id'), coalesce(max(length(CAST(tele_agent_id AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'cancel_reason_id' AS column_name, CAST(greatest(length('cancel_reason_id'), coalesce(max(length(CAST(cancel_reason_id AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'customer_fare_without_previous_due' AS column_name, CAST(greatest(length('customer_fare_without_previous_due'), coalesce(max(length(CAST(customer_fare_without_previous_due AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'pickup_time' AS column_name, CAST(greatest(length('pickup_time'), coalesce(max(length(CAST(pickup_time AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'trip_accepted_time' AS column_name, CAST(greatest(length('trip_accepted_time'), coalesce(max(length(CAST(trip_accepted_time AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'accept_vicinity_timestamp' AS column_name, CAST(greatest(length('accept_vicinity_timestamp'), coalesce(max(length(CAST(accept_vicinity_timestamp AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'trip_start_entry_timestamp' AS column_name, CAST(greatest(length('trip_start_entry_timestamp'), coalesce(max(length(CAST(trip_start_entry_timestamp AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'trip_ended_time' AS column_name, CAST(greatest(length('trip_ended_time'), coalesce(max(length(CAST(trip_ended_time AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'deleted_at' AS column_name, CAST(greatest(length('deleted_at'), coalesce(max(length(CAST(deleted_at AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'reference_order_id' AS column_name, CAST(greatest(length('reference_order_id'), coalesce(max(length(CAST(reference_order_id AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'from_address' AS column_name, CAST(greatest(length('from_address'), coalesce(max(length(CAST(from_address AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'created_at' AS column_name, CAST(greatest(length('created_at'), coalesce(max(length(CAST(created_at AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
UNION ALL
SELECT 'updated_at' AS column_name, CAST(greatest(length('updated_at'), coalesce(max(length(CAST(updated_at AS VARCHAR))), 0)) AS INTEGER) AS width FROM spot_orders
