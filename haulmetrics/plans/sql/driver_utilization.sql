-- Cuts every driver's day at all ends of slots and trips, and looks up what covers each piece.
WITH slots AS (
    SELECT DISTINCT driver_id, geo_region_id, login_date, greatest(start_interval, 0) AS s, least(end_interval, 86400) AS e
    FROM driver_logins
    WHERE driver_id IS NOT NULL AND geo_region_id IN (SELECT id FROM geo_regions)
      AND start_interval < end_interval AND greatest(start_interval, 0) < least(end_interval, 86400)
), trips AS (
    SELECT DISTINCT driver_id, trip_accepted_time AS s, trip_ended_time AS e
    FROM spot_orders
    WHERE status = 4 AND order_type = 0 AND deleted_at IS NULL AND driver_id IS NOT NULL AND trip_accepted_time < trip_ended_time
      AND NOT coalesce(trip_start_entry_timestamp - pickup_time >= 31536000, false)
), driver_days AS (
    SELECT DISTINCT driver_id, geo_region_id, login_date, epoch(login_date)::BIGINT AS midnight FROM slots
), day_trips AS (
    SELECT d.driver_id, geo_region_id, login_date, greatest(t.s - midnight, 0) AS s, least(t.e - midnight, 86400) AS e
    FROM driver_days d JOIN trips t ON t.driver_id = d.driver_id AND t.s < midnight + 86400 AND t.e > midnight
), cuts AS (
    SELECT driver_id, geo_region_id, login_date, s AS cut FROM slots UNION SELECT driver_id, geo_region_id, login_date, e FROM slots
    UNION SELECT driver_id, geo_region_id, login_date, s FROM day_trips UNION SELECT driver_id, geo_region_id, login_date, e FROM day_trips
), pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY driver_id, geo_region_id, login_date ORDER BY cut) - cut AS seconds FROM cuts
), covered AS (
    SELECT driver_id, geo_region_id, login_date, seconds,
           EXISTS (FROM day_trips t WHERE t.driver_id = p.driver_id AND t.geo_region_id = p.geo_region_id
                   AND t.login_date = p.login_date AND t.s <= p.cut AND t.e > p.cut) AS busy
    FROM pieces p
    WHERE seconds IS NOT NULL
      AND EXISTS (FROM slots t WHERE t.driver_id = p.driver_id AND t.geo_region_id = p.geo_region_id
                  AND t.login_date = p.login_date AND t.s <= p.cut AND t.e > p.cut)
)
SELECT geo_region_id, login_date, count(DISTINCT driver_id) AS drivers, sum(seconds)::BIGINT AS online_seconds,
       coalesce(sum(seconds) FILTER (busy), 0)::BIGINT AS busy_seconds,
       coalesce(sum(seconds) FILTER (busy), 0)::DOUBLE / sum(seconds)::DOUBLE AS utilization
FROM covered GROUP BY geo_region_id, login_date
