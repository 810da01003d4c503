-- Insert-only load of the orders edited from 2021 on into the table built from earlier edits.
WITH e AS (SELECT CustomerID::VARCHAR AS partition_key, OrderID::VARCHAR AS row_key, LastEditedWhen AS last_edited_when
           FROM trade_orders),
target AS (SELECT DISTINCT partition_key, row_key FROM e WHERE last_edited_when < TIMESTAMP '2021-01-01 00:00:00'),
u AS (SELECT *, row_number() OVER (PARTITION BY partition_key, row_key ORDER BY last_edited_when) AS rn
      FROM e WHERE last_edited_when >= TIMESTAMP '2021-01-01 00:00:00')
SELECT u.partition_key, u.row_key, u.last_edited_when,
  CASE WHEN u.rn = 1 AND t.row_key IS NULL THEN 'inserted' ELSE 'conflict' END AS status
FROM u LEFT JOIN target t ON t.partition_key = u.partition_key AND t.row_key = u.row_key
