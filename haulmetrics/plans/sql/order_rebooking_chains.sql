-- Every re-booked order resolved to the start of its chain, walking one reference at a time.
WITH RECURSIVE refs AS (SELECT id, reference_order_id AS ref FROM spot_orders WHERE reference_order_id IS NOT NULL),
walk(order_id, cur, depth) AS (
  SELECT id, ref, 1 FROM refs
  UNION ALL
  SELECT w.order_id, r.ref, w.depth + 1 FROM walk w JOIN refs r ON r.id = w.cur
  WHERE w.depth <= (SELECT count(*) FROM refs)),
ends AS (SELECT order_id, cur, depth FROM walk WHERE cur NOT IN (SELECT id FROM refs))
SELECT r.id AS order_id, e.cur AS root_order_id, CAST(e.depth AS INTEGER) AS depth, o.status AS root_status
FROM refs r LEFT JOIN ends e ON e.order_id = r.id LEFT JOIN spot_orders o ON o.id = e.cur
