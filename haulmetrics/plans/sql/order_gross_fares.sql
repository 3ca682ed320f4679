-- Current final fare rows of the completed orders of 2024-03-15, with net and gross fare.
WITH day_orders AS (
  SELECT * FROM spot_orders
  WHERE order_type = 0 AND deleted_at IS NULL
    AND ((pickup_time >= 1710460800 AND pickup_time < 1710547200)
         OR (trip_ended_time >= 1710460800 AND trip_ended_time < 1710547200))
    AND geo_region_id IN (SELECT id FROM geo_regions)),
completed AS (
  SELECT * FROM day_orders
  WHERE id IN (SELECT order_id FROM completions WHERE order_date = DATE '2024-03-15'))
SELECT c.id AS order_id, f.id AS fare_id, c.geo_region_id,
       c.customer_fare_without_previous_due AS fare,
       CAST(coalesce(c.customer_fare_without_previous_due + f.premium_discount + f.return_discount
                     + f.referral_discount + f.coupon_discount, 0) AS DECIMAL(23, 2)) AS gross_fare
FROM completed c JOIN order_fares f ON f.order_id = c.id
WHERE f.fare_type = 2 AND f.is_current
