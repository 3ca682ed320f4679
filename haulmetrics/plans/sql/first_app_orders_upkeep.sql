WITH loads AS (
    SELECT updated_at::DATE AS load_date, customer_id, geo_region_id, make_timestamp(pickup_time * 1000000)::DATE AS day,
           status = 4 AND order_type = 0 AND deleted_at IS NULL AND tele_agent_id IS NULL AND source IN (2, 3) AS counted
    FROM spot_orders
), shares AS (
    SELECT load_date, customer_id, geo_region_id, min(day) AS day, count(*) AS orders
    FROM loads WHERE counted GROUP BY ALL
), compared AS (
    SELECT *, min(day) OVER (PARTITION BY customer_id, geo_region_id ORDER BY load_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM shares
)
SELECT load_date, coalesce(sum(orders), 0)::BIGINT AS orders, count(*) FILTER (day IS NOT NULL AND earlier IS NULL) AS pairs_added,
       count(*) FILTER (day < earlier) AS pairs_earlier
FROM (SELECT DISTINCT load_date FROM loads) LEFT JOIN compared USING (load_date) GROUP BY load_date
