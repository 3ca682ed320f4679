-- Cancelled bookings per city and reason by whether the customer replaced them within a day, later or never.
WITH bookings AS (SELECT * FROM spot_orders WHERE order_type = 0 AND deleted_at IS NULL),
fates AS (
    SELECT c.id, c.customer_id, c.geo_region_id, c.cancel_reason_id, count(s.id) AS successors,
           count(*) FILTER (s.pickup_time <= c.pickup_time + 86400) AS soon
    FROM bookings c LEFT JOIN bookings s ON s.customer_id = c.customer_id AND s.status = 4 AND s.created_at >= c.created_at
    WHERE c.status = 5 GROUP BY ALL
)
SELECT geo_region_id, cancel_reason_id, count(*) AS cancelled, count(*) FILTER (soon > 0) AS replaced,
       count(*) FILTER (successors > 0 AND soon = 0) AS returned_later, count(*) FILTER (successors = 0) AS never_returned,
       count(DISTINCT customer_id) FILTER (successors = 0) AS customers_lost
FROM fates GROUP BY geo_region_id, cancel_reason_id
