-- Last order of each order's backorder chain; null on loops.
WITH RECURSIVE o AS (
  SELECT OrderID, arg_max(BackorderOrderID, LastEditedWhen) AS nxt FROM trade_orders GROUP BY OrderID),
n AS (SELECT o.OrderID, CASE WHEN EXISTS (SELECT 1 FROM o p WHERE p.OrderID = o.nxt) THEN o.nxt END AS nxt FROM o),
walk(start_id, cur, hops) AS (
  SELECT OrderID, OrderID, 0 FROM n
  UNION ALL
  SELECT w.start_id, n.nxt, w.hops + 1 FROM walk w JOIN n ON n.OrderID = w.cur
  WHERE n.nxt IS NOT NULL AND w.hops < (SELECT count(*) FROM n))
SELECT n.OrderID AS order_id, e.cur AS chain_end, e.hops::INTEGER AS hops
FROM n LEFT JOIN (
  SELECT w.start_id, w.cur, w.hops FROM walk w JOIN n ON n.OrderID = w.cur WHERE n.nxt IS NULL) e
  ON e.start_id = n.OrderID
