-- Order partition keys holding at least 1% of the rows, exact counts.
SELECT CustomerID::VARCHAR AS partition_key, count(*) AS est_rows
FROM trade_orders GROUP BY CustomerID
HAVING count(*) >= 0.01 * (SELECT count(*) FROM trade_orders)
