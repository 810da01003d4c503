-- Customers with their latest orders and each order's distinct lines, nested and sorted by id.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY LastEditedWhen DESC) AS rn
                 FROM trade_orders)
  WHERE rn = 1 AND CustomerID IN (SELECT CustomerID FROM trade_customers)),
l AS (SELECT DISTINCT * FROM trade_order_lines),
ol AS (
  SELECT o.OrderID, o.CustomerID, o.OrderDate, o.LastEditedWhen,
    coalesce(list({'order_line_id': l.OrderLineID, 'stock_item_id': l.StockItemID, 'quantity': l.Quantity,
                   'unit_price': l.UnitPrice} ORDER BY l.OrderLineID) FILTER (WHERE l.OrderLineID IS NOT NULL), [])
      AS lines
  FROM o LEFT JOIN l ON l.OrderID = o.OrderID
  GROUP BY o.OrderID, o.CustomerID, o.OrderDate, o.LastEditedWhen),
co AS (
  SELECT CustomerID, list({'order_id': OrderID, 'order_date': OrderDate, 'last_edited_when': LastEditedWhen,
                           'lines': lines} ORDER BY OrderID) AS orders
  FROM ol GROUP BY CustomerID)
SELECT c.CustomerCategoryID AS customer_category_id, k.CustomerCategoryName AS customer_category_name,
  c.CustomerID AS customer_id, c.CustomerName AS customer_name, coalesce(co.orders, []) AS orders
FROM trade_customers c
LEFT JOIN customer_categories k ON k.CustomerCategoryID = c.CustomerCategoryID
LEFT JOIN co ON co.CustomerID = c.CustomerID
