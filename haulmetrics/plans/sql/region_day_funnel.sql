-- Booking funnel per known city and pickup day.
SELECT geo_region_id, DATE '1970-01-01' + CAST(floor(pickup_time / 86400) AS INTEGER) AS pickup_date, count(*) AS booked,
       count(trip_accepted_time) AS assigned, count(trip_start_entry_timestamp) AS reached_pickup,
       count(*) FILTER (WHERE status = 4) AS completed, count(*) FILTER (WHERE status = 5) AS cancelled,
       CAST(count(*) FILTER (WHERE status = 4) AS DOUBLE) / count(*) AS completion_rate
FROM spot_orders
WHERE order_type = 0 AND deleted_at IS NULL AND geo_region_id IN (SELECT id FROM geo_regions)
GROUP BY ALL
