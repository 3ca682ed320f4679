-- Supply report of 2024-03-15: each metric computed on its own, then joined per city.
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
eligible AS (
  SELECT * FROM drivers
  WHERE active_status = 0 AND intercity_flag = 0 AND engagement_type IN (0, 3) AND app_version >= 17),
shifts AS (
  SELECT geo_region_id, created_at, shift_start, shift_end FROM (
    SELECT geo_region_id, created_at,
           engagement_start_hour * 3600 + engagement_start_minutes * 60 AS shift_start,
           engagement_end_hour * 3600 + engagement_end_minutes * 60 AS shift_end,
           row_number() OVER (PARTITION BY geo_region_id
                              ORDER BY created_at DESC NULLS LAST,
                                       engagement_start_hour * 3600 + engagement_start_minutes * 60,
                                       engagement_end_hour * 3600 + engagement_end_minutes * 60) AS rn
    FROM shift_timings WHERE engagement_type = 3)
  WHERE rn = 1),
hours AS (
  SELECT l.geo_region_id, l.driver_id, sum(l.total_login) AS h
  FROM driver_logins l JOIN shifts s ON s.geo_region_id = l.geo_region_id
  WHERE l.login_date = DATE '2024-03-15' AND l.driver_id IS NOT NULL
    AND l.start_interval BETWEEN s.shift_start AND s.shift_end
    AND l.end_interval BETWEEN s.shift_start AND s.shift_end
  GROUP BY 1, 2),
valid AS (SELECT * FROM hours WHERE h * 60 >= 30),
busy AS (SELECT DISTINCT driver_id FROM completed WHERE driver_id IS NOT NULL),
idle AS (SELECT id AS driver_id FROM eligible WHERE id NOT IN (SELECT driver_id FROM busy)),
driver_orders AS (
  SELECT geo_region_id, driver_id, count(DISTINCT id) AS n FROM completed
  WHERE driver_id IN (SELECT id FROM eligible) GROUP BY 1, 2),
m_unique AS (
  SELECT geo_region_id, count(DISTINCT driver_id) AS unique_drivers_on_orders FROM completed
  WHERE driver_id IS NOT NULL GROUP BY 1),
m_new AS (
  SELECT geo_region_id, count(DISTINCT id) AS new_drivers FROM eligible
  WHERE date_of_join = DATE '2024-03-15' GROUP BY 1),
m_tiers AS (
  SELECT geo_region_id,
         count(*) FILTER (WHERE n = 1) AS with_1_order,
         count(*) FILTER (WHERE n = 2) AS with_2_orders,
         count(*) FILTER (WHERE n >= 3) AS with_3_and_more_orders
  FROM driver_orders GROUP BY 1),
m_login AS (
  SELECT geo_region_id, CAST(sum(h) AS DOUBLE) / count(*) AS avg_login_hrs, count(*) AS logged_in_drivers,
         count(*) FILTER (WHERE h >= 4) AS logged_in_4hours,
         count(*) FILTER (WHERE h >= 6) AS logged_in_6hours,
         count(*) FILTER (WHERE h >= 8) AS logged_in_8hours
  FROM valid GROUP BY 1),
m_idle AS (
  SELECT geo_region_id,
         count(*) FILTER (WHERE h > 4) AS loggedin4hrs_zero_orders,
         count(*) FILTER (WHERE h > 6) AS loggedin6hrs_zero_orders,
         count(*) FILTER (WHERE h > 8) AS loggedin8hrs_zero_orders
  FROM valid WHERE driver_id IN (SELECT driver_id FROM idle) GROUP BY 1),
present AS (
  SELECT geo_region_id FROM m_unique
  UNION SELECT geo_region_id FROM m_new
  UNION SELECT geo_region_id FROM m_login)
SELECT geo_region_id, r.name AS city_name, DATE '2024-03-15' AS report_date,
       CAST(coalesce(m_unique.unique_drivers_on_orders, 0) AS BIGINT) AS unique_drivers_on_orders,
       CAST(coalesce(m_new.new_drivers, 0) AS BIGINT) AS new_drivers,
       CAST(coalesce(m_tiers.with_1_order, 0) AS BIGINT) AS with_1_order,
       CAST(coalesce(m_tiers.with_2_orders, 0) AS BIGINT) AS with_2_orders,
       CAST(coalesce(m_tiers.with_3_and_more_orders, 0) AS BIGINT) AS with_3_and_more_orders,
       round_even(coalesce(m_login.avg_login_hrs, 0) * 100, 0) / 100 AS avg_login_hrs,
       CAST(coalesce(m_login.logged_in_drivers, 0) AS BIGINT) AS logged_in_drivers,
       CAST(coalesce(m_login.logged_in_4hours, 0) AS BIGINT) AS logged_in_4hours,
       CAST(coalesce(m_login.logged_in_6hours, 0) AS BIGINT) AS logged_in_6hours,
       CAST(coalesce(m_login.logged_in_8hours, 0) AS BIGINT) AS logged_in_8hours,
       CAST(coalesce(m_idle.loggedin4hrs_zero_orders, 0) AS BIGINT) AS loggedin4hrs_zero_orders,
       CAST(coalesce(m_idle.loggedin6hrs_zero_orders, 0) AS BIGINT) AS loggedin6hrs_zero_orders,
       CAST(coalesce(m_idle.loggedin8hrs_zero_orders, 0) AS BIGINT) AS loggedin8hrs_zero_orders
FROM present JOIN regions r ON r.id = present.geo_region_id
LEFT JOIN m_unique USING (geo_region_id)
LEFT JOIN m_new USING (geo_region_id)
LEFT JOIN m_tiers USING (geo_region_id)
LEFT JOIN m_login USING (geo_region_id)
LEFT JOIN m_idle USING (geo_region_id)
