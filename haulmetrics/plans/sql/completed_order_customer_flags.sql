-- Completed orders of 2024-03-15 flagged by new / returning customer.
WITH regions AS (SELECT DISTINCT id FROM geo_regions),
day_orders AS (
  SELECT * FROM spot_orders
  WHERE order_type = 0 AND deleted_at IS NULL
    AND ((pickup_time >= 1710460800 AND pickup_time < 1710547200)
         OR (trip_ended_time >= 1710460800 AND trip_ended_time < 1710547200))
    AND geo_region_id IN (SELECT id FROM regions)),
completed AS (
  SELECT * FROM day_orders
  WHERE id IN (SELECT order_id FROM completions WHERE order_date = DATE '2024-03-15')),
new_pairs AS (
  SELECT DISTINCT id, geo_region_id FROM customers
  WHERE first_order_time >= 1710460800 AND first_order_time < 1710547200)
SELECT c.id AS order_id, c.geo_region_id, c.customer_id,
       c.customer_id IN (SELECT id FROM new_pairs) AS is_new,
       NOT EXISTS (SELECT 1 FROM new_pairs p WHERE p.id = c.customer_id AND p.geo_region_id = c.geo_region_id) AS is_old
FROM completed c
