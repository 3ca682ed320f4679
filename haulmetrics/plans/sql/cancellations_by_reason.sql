-- Cancelled orders of 2024-03-15 per city and cancellation reason.
WITH reasons AS (SELECT DISTINCT id, name, status, platform_accountable FROM cancel_reasons),
cancelled AS (
  SELECT * FROM spot_orders
  WHERE order_type = 0 AND deleted_at IS NULL AND status = 5
    AND ((pickup_time >= 1710460800 AND pickup_time < 1710547200)
         OR (trip_ended_time >= 1710460800 AND trip_ended_time < 1710547200))
    AND geo_region_id IN (SELECT id FROM geo_regions)),
counts AS (SELECT geo_region_id, cancel_reason_id, count(*) AS cancelled FROM cancelled GROUP BY ALL)
SELECT c.geo_region_id, c.cancel_reason_id, r.name AS reason_name,
       CASE r.platform_accountable WHEN 't' THEN true WHEN 'f' THEN false END AS platform_at_fault,
       r.status = 0 AS reason_counted, c.cancelled
FROM counts c LEFT JOIN reasons r ON r.id = c.cancel_reason_id
