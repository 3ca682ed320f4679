-- Earliest completed app order date and app order count per (customer, city), over all history.
SELECT customer_id, geo_region_id,
       min(DATE '1970-01-01' + CAST(floor(pickup_time / 86400) AS INTEGER)) AS first_app_order_date,
       count(*) AS orders
FROM spot_orders
WHERE status = 4 AND order_type = 0 AND deleted_at IS NULL AND tele_agent_id IS NULL AND source IN (2, 3)
GROUP BY customer_id, geo_region_id
