-- Entities stored per table by the trade export: rows whose parents exist.
SELECT 'categories' AS entity_table, count(DISTINCT CustomerCategoryID) AS rows FROM customer_categories
UNION ALL
SELECT 'customers', count(DISTINCT (c.CustomerCategoryID, c.CustomerID)) FROM trade_customers c
  JOIN customer_categories k ON k.CustomerCategoryID = c.CustomerCategoryID
  JOIN cities t ON t.CityID = c.DeliveryCityID
UNION ALL
SELECT 'orders', count(DISTINCT (CustomerID, OrderID)) FROM trade_orders
  WHERE CustomerID IN (SELECT CustomerID FROM trade_customers)
UNION ALL
SELECT 'order_lines', count(DISTINCT (OrderID, OrderLineID)) FROM trade_order_lines
  WHERE OrderID IN (SELECT OrderID FROM trade_orders)
