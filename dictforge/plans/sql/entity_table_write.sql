-- Order line entities written: one per row, copies included.
SELECT count(*) AS rows_written FROM trade_order_lines
