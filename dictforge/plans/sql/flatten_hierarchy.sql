-- Customers, their latest orders and the distinct lines of each, one row per line.
WITH o AS (
  SELECT OrderID, arg_max(CustomerID, LastEditedWhen) AS CustomerID, arg_max(OrderDate, LastEditedWhen) AS OrderDate
  FROM trade_orders GROUP BY OrderID),
l AS (SELECT DISTINCT * FROM trade_order_lines)
SELECT c.CustomerID AS customer_id, c.CustomerName AS customer_name, o.OrderID AS order_id, o.OrderDate AS order_date,
  l.OrderLineID AS order_line_id, l.StockItemID AS stock_item_id, l.Quantity AS quantity, l.UnitPrice AS unit_price
FROM trade_customers c
LEFT JOIN o ON o.CustomerID = c.CustomerID
LEFT JOIN l ON l.OrderID = o.OrderID
