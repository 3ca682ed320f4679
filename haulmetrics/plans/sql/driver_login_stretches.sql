-- Back-to-back login slots of a driver's day merged into stretches.
WITH s AS (SELECT DISTINCT * FROM driver_logins WHERE driver_id IS NOT NULL),
m AS (
  SELECT *, max(end_interval) OVER (PARTITION BY driver_id, login_date, geo_region_id
                                    ORDER BY start_interval, end_interval
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM s),
k AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_interval > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY driver_id, login_date, geo_region_id ORDER BY start_interval, end_interval
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
  FROM m)
SELECT driver_id, login_date, geo_region_id, min(start_interval) AS stretch_start, max(end_interval) AS stretch_end,
       count(*) AS slots, CAST(sum(total_login) AS DECIMAL(20, 2)) AS hours
FROM k
GROUP BY driver_id, login_date, geo_region_id, stretch
