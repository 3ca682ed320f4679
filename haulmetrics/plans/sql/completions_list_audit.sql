-- Problems of the completed-orders list, one row per (order_id, issue), with times listed.
WITH l AS (
  SELECT c.order_id, c.order_date, o.id AS oid, o.status,
         DATE '1970-01-01' + CAST(floor(o.trip_ended_time / 86400) AS INTEGER) AS end_date
  FROM completions c LEFT JOIN spot_orders o ON o.id = c.order_id),
g AS (
  SELECT order_id, count(*) AS listings, max(oid) AS oid, max(status) AS status,
         count(*) FILTER (WHERE order_date <> end_date) AS mismatched
  FROM l GROUP BY order_id)
SELECT order_id, 'repeated' AS issue, listings FROM g WHERE listings > 1
UNION ALL SELECT order_id, 'no_order', listings FROM g WHERE oid IS NULL
UNION ALL SELECT order_id, 'not_completed', listings FROM g WHERE oid IS NOT NULL AND status <> 4
UNION ALL SELECT order_id, 'date_mismatch', listings FROM g WHERE mismatched > 0
UNION ALL SELECT id, 'unlisted', CAST(0 AS BIGINT) FROM spot_orders
  WHERE status = 4 AND trip_ended_time IS NOT NULL AND id NOT IN (SELECT order_id FROM completions)
