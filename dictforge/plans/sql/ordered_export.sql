-- Order entity keys with their position in text order.
SELECT row_number() OVER (ORDER BY partition_key COLLATE "C", row_key COLLATE "C") AS position, partition_key, row_key
FROM (SELECT DISTINCT CustomerID::VARCHAR AS partition_key, OrderID::VARCHAR AS row_key FROM trade_orders)
