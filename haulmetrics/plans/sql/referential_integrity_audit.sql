-- Child rows and distinct keys that reference nothing, per reference.
SELECT 'spot_orders.customer_id' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.id IS NULL THEN c.customer_id END) AS orphan_keys
FROM spot_orders c LEFT JOIN (SELECT DISTINCT id FROM customers) p ON p.id = c.customer_id
WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'spot_orders.driver_id' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.id IS NULL THEN c.driver_id END) AS orphan_keys
FROM spot_orders c LEFT JOIN (SELECT DISTINCT id FROM drivers) p ON p.id = c.driver_id
WHERE c.driver_id IS NOT NULL
UNION ALL
SELECT 'spot_orders.geo_region_id' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.id IS NULL THEN c.geo_region_id END) AS orphan_keys
FROM spot_orders c LEFT JOIN (SELECT DISTINCT id FROM geo_regions) p ON p.id = c.geo_region_id
WHERE c.geo_region_id IS NOT NULL
UNION ALL
SELECT 'spot_orders.cancel_reason_id' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.id IS NULL THEN c.cancel_reason_id END) AS orphan_keys
FROM spot_orders c LEFT JOIN (SELECT DISTINCT id FROM cancel_reasons) p ON p.id = c.cancel_reason_id
WHERE c.cancel_reason_id IS NOT NULL
UNION ALL
SELECT 'completions.order_id' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.id IS NULL THEN c.order_id END) AS orphan_keys
FROM completions c LEFT JOIN (SELECT DISTINCT id FROM spot_orders) p ON p.id = c.order_id
WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'order_fares.order_id' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.id IS NULL THEN c.order_id END) AS orphan_keys
FROM order_fares c LEFT JOIN (SELECT DISTINCT id FROM spot_orders) p ON p.id = c.order_id
WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'order_locations.order_id' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.id IS NULL THEN c.order_id END) AS orphan_keys
FROM order_locations c LEFT JOIN (SELECT DISTINCT id FROM spot_orders) p ON p.id = c.order_id
WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'driver_logins.driver_id' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.id IS NULL THEN c.driver_id END) AS orphan_keys
FROM driver_logins c LEFT JOIN (SELECT DISTINCT id FROM drivers) p ON p.id = c.driver_id
WHERE c.driver_id IS NOT NULL
