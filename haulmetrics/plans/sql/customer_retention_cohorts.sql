-- Active customers per home city, week of first order and weeks since.
WITH members AS (
    SELECT id, geo_region_id, CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(first_order_time / 86400) AS INTEGER)) AS DATE) AS cohort_week
    FROM customers WHERE first_order_time IS NOT NULL
), done AS (
    SELECT customer_id, CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(pickup_time / 86400) AS INTEGER)) AS DATE) AS week
    FROM spot_orders WHERE status = 4 AND order_type = 0 AND deleted_at IS NULL
), sizes AS (SELECT geo_region_id, cohort_week, count(*) AS customers FROM members GROUP BY ALL)
SELECT m.geo_region_id, m.cohort_week, (week - m.cohort_week) // 7 AS weeks_since, any_value(customers) AS customers,
       count(DISTINCT id) AS active, count(*) AS orders, count(DISTINCT id) / any_value(customers) AS retention
FROM members m JOIN done ON customer_id = id AND week >= cohort_week
JOIN sizes s ON s.geo_region_id IS NOT DISTINCT FROM m.geo_region_id AND s.cohort_week = m.cohort_week
GROUP BY m.geo_region_id, m.cohort_week, weeks_since
