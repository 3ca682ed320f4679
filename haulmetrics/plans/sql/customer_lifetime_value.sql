-- Lifetime completed orders, exact fare value, first and last order day and cities per customer.
SELECT customer_id, count(*) AS lifetime_orders,
       CAST(coalesce(sum(customer_fare_without_previous_due), 0) AS DECIMAL(28, 2)) AS lifetime_value,
       min(DATE '1970-01-01' + CAST(floor(pickup_time / 86400) AS INTEGER)) AS first_order_date,
       max(DATE '1970-01-01' + CAST(floor(pickup_time / 86400) AS INTEGER)) AS last_order_date,
       count(DISTINCT geo_region_id) AS regions
FROM spot_orders
WHERE status = 4 AND order_type = 0 AND deleted_at IS NULL
GROUP BY customer_id
