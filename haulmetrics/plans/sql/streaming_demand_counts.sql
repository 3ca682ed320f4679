-- Final state of the order-count stream: bookings, completions, cancellations and fare per city and day.
SELECT geo_region_id, DATE '1970-01-01' + CAST(floor(pickup_time / 86400) AS INTEGER) AS pickup_date, count(*) AS bookings,
       count(*) FILTER (WHERE status = 4) AS completed, count(*) FILTER (WHERE status = 5) AS cancelled,
       CAST(coalesce(sum(customer_fare_without_previous_due) FILTER (WHERE status = 4), 0) AS DECIMAL(28, 2)) AS fare_total
FROM spot_orders
WHERE order_type = 0 AND deleted_at IS NULL AND geo_region_id IN (SELECT id FROM geo_regions)
GROUP BY ALL
