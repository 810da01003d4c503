-- Orders with customer and category names; unmatched rows dropped.
SELECT o.OrderID AS order_id, o.LastEditedWhen AS last_edited_when, o.CustomerID AS customer_id,
  c.CustomerName AS customer_name, k.CustomerCategoryName AS customer_category_name
FROM trade_orders o
JOIN trade_customers c ON c.CustomerID = o.CustomerID
JOIN customer_categories k ON k.CustomerCategoryID = c.CustomerCategoryID
