-- Order entities of the busiest customer's partition.
SELECT CustomerID::VARCHAR AS partition_key, OrderID::VARCHAR AS row_key,
  arg_max(OrderDate, LastEditedWhen) AS order_date, max(LastEditedWhen) AS last_edited_when
FROM trade_orders WHERE CustomerID::VARCHAR = '1000001'
GROUP BY CustomerID, OrderID
