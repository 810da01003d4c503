-- Trade rows whose parent is missing.
SELECT 'trade_customers' AS source_table, 'missing_category' AS reason, CustomerID AS record_id,
  CustomerCategoryID AS parent_id
FROM trade_customers c
WHERE NOT EXISTS (SELECT 1 FROM customer_categories k WHERE k.CustomerCategoryID = c.CustomerCategoryID)
UNION ALL
SELECT 'trade_customers', 'missing_city', CustomerID, DeliveryCityID
FROM trade_customers c WHERE NOT EXISTS (SELECT 1 FROM cities t WHERE t.CityID = c.DeliveryCityID)
UNION ALL
SELECT 'trade_orders', 'missing_customer', OrderID, CustomerID
FROM trade_orders o WHERE NOT EXISTS (SELECT 1 FROM trade_customers c WHERE c.CustomerID = o.CustomerID)
UNION ALL
SELECT 'trade_order_lines', 'missing_order', OrderLineID, OrderID
FROM trade_order_lines l WHERE NOT EXISTS (SELECT 1 FROM trade_orders o WHERE o.OrderID = l.OrderID)
