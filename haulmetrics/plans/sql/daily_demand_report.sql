-- Demand report of 2024-03-15: each metric computed on its own, then joined per city.
WITH regions AS (SELECT DISTINCT id, name FROM geo_regions),
day_orders AS (
  SELECT * FROM spot_orders
  WHERE order_type = 0 AND deleted_at IS NULL
    AND ((pickup_time >= 1710460800 AND pickup_time < 1710547200)
         OR (trip_ended_time >= 1710460800 AND trip_ended_time < 1710547200))
    AND geo_region_id IN (SELECT id FROM regions)),
completed AS (
  SELECT * FROM day_orders
  WHERE id IN (SELECT order_id FROM completions WHERE order_date = DATE '2024-03-15')),
cancelled AS (SELECT * FROM day_orders WHERE status = 5),
reasons AS (SELECT DISTINCT id, status, platform_accountable FROM cancel_reasons),
new_pairs AS (
  SELECT DISTINCT id, geo_region_id FROM customers
  WHERE first_order_time >= 1710460800 AND first_order_time < 1710547200),
fared AS (
  SELECT c.geo_region_id, c.driver_id,
         coalesce(c.customer_fare_without_previous_due + f.premium_discount + f.return_discount
                  + f.referral_discount + f.coupon_discount, 0) AS gross,
         f.travel_distance, f.travel_duration
  FROM completed c JOIN order_fares f ON f.order_id = c.id
  WHERE f.fare_type = 2 AND f.is_current),
located AS (
  SELECT c.geo_region_id, c.driver_id, l.accept_start_trip_distance AS dry_run
  FROM completed c JOIN order_locations l ON l.order_id = c.id),
first_app AS (
  SELECT customer_id, geo_region_id,
         min(DATE '1970-01-01' + CAST(floor(pickup_time / 86400) AS INTEGER)) AS first_date
  FROM spot_orders
  WHERE status = 4 AND order_type = 0 AND deleted_at IS NULL AND tele_agent_id IS NULL AND source IN (2, 3)
  GROUP BY customer_id, geo_region_id),
m_completed AS (SELECT geo_region_id, count(*) AS completed FROM completed GROUP BY 1),
m_cancelled AS (SELECT geo_region_id, count(*) AS cancelled FROM cancelled GROUP BY 1),
m_platform AS (
  SELECT c.geo_region_id, count(*) AS platform_cancellations
  FROM cancelled c JOIN reasons r ON r.id = c.cancel_reason_id
  WHERE r.status = 0 AND r.platform_accountable = 't' GROUP BY 1),
m_channels AS (
  SELECT geo_region_id,
         count(*) FILTER (WHERE source = 0) AS cc_orders,
         count(*) FILTER (WHERE source IN (2, 3)) AS app_orders,
         count(*) FILTER (WHERE fos_id IS NOT NULL) AS fos_customer_orders,
         count(*) FILTER (WHERE fos_id IS NULL) AS organic_customer_orders
  FROM completed GROUP BY 1),
m_old AS (
  SELECT geo_region_id, count(*) AS by_old_customer FROM completed c
  WHERE NOT EXISTS (SELECT 1 FROM new_pairs p WHERE p.id = c.customer_id AND p.geo_region_id = c.geo_region_id)
  GROUP BY 1),
m_new AS (
  SELECT geo_region_id, count(DISTINCT id) AS by_new_customer FROM completed
  WHERE customer_id IN (SELECT id FROM new_pairs) GROUP BY 1),
m_unfulfilled AS (
  SELECT geo_region_id, count(*) AS unfulfilled_new_customers FROM cancelled
  WHERE customer_id IN (SELECT id FROM new_pairs) GROUP BY 1),
m_unique AS (SELECT geo_region_id, count(DISTINCT customer_id) AS unique_customers FROM completed GROUP BY 1),
m_first AS (
  SELECT geo_region_id, count(*) AS first_time_app_users FROM first_app
  WHERE first_date = DATE '2024-03-15' GROUP BY 1),
m_fare AS (
  SELECT geo_region_id, CAST(sum(customer_fare_without_previous_due) AS DOUBLE) AS net_revenue,
         CAST(sum(customer_fare_without_previous_due) AS DOUBLE) / count(customer_fare_without_previous_due) AS avg_ticket_size
  FROM completed GROUP BY 1),
m_gross AS (SELECT geo_region_id, CAST(sum(gross) AS DOUBLE) AS gross_revenue FROM fared GROUP BY 1),
m_trip AS (
  SELECT geo_region_id,
         CAST(sum(travel_distance) AS DOUBLE) / count(travel_distance) AS avg_trip_distance,
         CAST(sum(travel_duration) AS DOUBLE) / count(travel_duration) AS avg_trip_duration
  FROM fared WHERE driver_id IS NOT NULL GROUP BY 1),
m_dry AS (
  SELECT geo_region_id, CAST(sum(dry_run) AS DOUBLE) / count(dry_run) AS avg_dry_run
  FROM located WHERE driver_id IS NOT NULL AND dry_run IS NOT NULL GROUP BY 1),
m_delay AS (
  SELECT geo_region_id,
         count(*) FILTER (WHERE late >= 0 AND late < 900) AS delayed_0_15_mins,
         count(*) FILTER (WHERE late >= 900 AND late < 1800) AS delayed_15_30_mins,
         count(*) FILTER (WHERE late >= 1800 AND late < 3600) AS delayed_30_60_mins,
         count(*) FILTER (WHERE late >= 3600 AND late < 31536000) AS delayed_by_1_hour
  FROM (SELECT geo_region_id, trip_start_entry_timestamp - pickup_time AS late FROM completed
        WHERE accept_vicinity_timestamp - trip_accepted_time >= 600)
  GROUP BY 1),
present AS (
  SELECT geo_region_id FROM m_completed
  UNION SELECT geo_region_id FROM m_cancelled
  UNION SELECT geo_region_id FROM m_first)
SELECT * FROM (
SELECT geo_region_id, r.name AS city_name, DATE '2024-03-15' AS report_date,
       CAST(coalesce(m_completed.completed, 0) AS BIGINT) AS completed,
       CAST(coalesce(m_cancelled.cancelled, 0) AS BIGINT) AS cancelled,
       CAST(coalesce(m_platform.platform_cancellations, 0) AS BIGINT) AS platform_cancellations,
       round_even(coalesce(CASE WHEN coalesce(m_completed.completed, 0) > 0 THEN CAST(coalesce(m_cancelled.cancelled, 0) * 100 AS DOUBLE) / CAST(coalesce(m_cancelled.cancelled, 0) + m_completed.completed AS DOUBLE) ELSE 0.0 END, 0) * 100, 0) / 100 AS cancellation_percentage,
       CAST(coalesce(m_channels.cc_orders, 0) AS BIGINT) AS cc_orders,
       CAST(coalesce(m_channels.app_orders, 0) AS BIGINT) AS app_orders,
       CAST(coalesce(m_channels.fos_customer_orders, 0) AS BIGINT) AS fos_customer_orders,
       CAST(coalesce(m_channels.organic_customer_orders, 0) AS BIGINT) AS organic_customer_orders,
       CAST(coalesce(m_old.by_old_customer, 0) AS BIGINT) AS by_old_customer,
       CAST(coalesce(m_new.by_new_customer, 0) AS BIGINT) AS by_new_customer,
       CAST(coalesce(m_unfulfilled.unfulfilled_new_customers, 0) AS BIGINT) AS unfulfilled_new_customers,
       round_even(coalesce(m_fare.net_revenue, 0) * 100, 0) / 100 AS net_revenue,
       round_even(coalesce(m_gross.gross_revenue, 0) * 100, 0) / 100 AS gross_revenue,
       round_even(coalesce(m_fare.avg_ticket_size, 0) * 100, 0) / 100 AS avg_ticket_size,
       round_even(coalesce(m_trip.avg_trip_distance, 0) * 100, 0) / 100 AS avg_trip_distance,
       round_even(coalesce(m_dry.avg_dry_run, 0) * 100, 0) / 100 AS avg_dry_run,
       round_even(coalesce(m_trip.avg_trip_duration, 0) * 100, 0) / 100 AS avg_trip_duration,
       CAST(coalesce(m_delay.delayed_0_15_mins, 0) AS BIGINT) AS delayed_0_15_mins,
       CAST(coalesce(m_delay.delayed_15_30_mins, 0) AS BIGINT) AS delayed_15_30_mins,
       CAST(coalesce(m_delay.delayed_30_60_mins, 0) AS BIGINT) AS delayed_30_60_mins,
       CAST(coalesce(m_delay.delayed_by_1_hour, 0) AS BIGINT) AS delayed_by_1_hour,
       CAST(coalesce(m_unique.unique_customers, 0) AS BIGINT) AS unique_customers,
       CAST(coalesce(m_first.first_time_app_users, 0) AS BIGINT) AS first_time_app_users
FROM present JOIN regions r ON r.id = present.geo_region_id
LEFT JOIN m_completed USING (geo_region_id)
LEFT JOIN m_cancelled USING (geo_region_id)
LEFT JOIN m_platform USING (geo_region_id)
LEFT JOIN m_channels USING (geo_region_id)
LEFT JOIN m_old USING (geo_region_id)
LEFT JOIN m_new USING (geo_region_id)
LEFT JOIN m_unfulfilled USING (geo_region_id)
LEFT JOIN m_unique USING (geo_region_id)
LEFT JOIN m_first USING (geo_region_id)
LEFT JOIN m_fare USING (geo_region_id)
LEFT JOIN m_gross USING (geo_region_id)
LEFT JOIN m_trip USING (geo_region_id)
LEFT JOIN m_dry USING (geo_region_id)
LEFT JOIN m_delay USING (geo_region_id)
)
