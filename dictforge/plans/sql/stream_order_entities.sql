-- Order entity table kept by the stream of extracts.
SELECT partition_key, row_key, order_id, customer_id, order_date, comments, last_edited_when
FROM (
  SELECT CustomerID::VARCHAR AS partition_key, OrderID::VARCHAR AS row_key, OrderID AS order_id,
    CustomerID AS customer_id, OrderDate AS order_date, Comments AS comments, LastEditedWhen AS last_edited_when,
    row_number() OVER (PARTITION BY CustomerID, OrderID ORDER BY LastEditedWhen DESC) AS rn
  FROM trade_orders)
WHERE rn = 1
