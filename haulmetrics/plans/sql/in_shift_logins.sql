-- Login slots of 2024-03-15 wholly inside their city's current shift.
WITH shifts AS (
  SELECT geo_region_id, shift_start, shift_end FROM (
    SELECT geo_region_id,
           engagement_start_hour * 3600 + engagement_start_minutes * 60 AS shift_start,
           engagement_end_hour * 3600 + engagement_end_minutes * 60 AS shift_end,
           row_number() OVER (PARTITION BY geo_region_id
                              ORDER BY created_at DESC NULLS LAST,
                                       engagement_start_hour * 3600 + engagement_start_minutes * 60,
                                       engagement_end_hour * 3600 + engagement_end_minutes * 60) AS rn
    FROM shift_timings WHERE engagement_type = 3)
  WHERE rn = 1)
SELECT l.geo_region_id, l.driver_id, l.login_date, l.start_interval, l.end_interval, l.total_login
FROM driver_logins l JOIN shifts s ON s.geo_region_id = l.geo_region_id
WHERE l.login_date = DATE '2024-03-15'
  AND l.start_interval BETWEEN s.shift_start AND s.shift_end
  AND l.end_interval BETWEEN s.shift_start AND s.shift_end
