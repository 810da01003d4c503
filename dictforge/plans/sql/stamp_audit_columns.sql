-- Staging envelope for every order row.
SELECT OrderID AS order_id, false AS source_deleted, TIMESTAMP '2023-01-01 00:00:00' AS create_ts,
  TIMESTAMP '2023-01-01 00:00:00' AS modify_ts, 'loader' AS modify_id
FROM trade_orders
