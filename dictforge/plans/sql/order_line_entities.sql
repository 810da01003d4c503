-- One order line entity per row, money as decimal text.
SELECT OrderID::VARCHAR AS partition_key, OrderLineID::VARCHAR AS row_key, OrderLineID AS order_line_id,
  OrderID AS order_id, StockItemID AS stock_item_id, Description AS description, PackageTypeID AS package_type_id,
  Quantity AS quantity, UnitPrice::VARCHAR AS unit_price, TaxRate::VARCHAR AS tax_rate,
  PickedQuantity AS picked_quantity, PickingCompletedWhen AS picking_completed_when,
  LastEditedBy AS last_edited_by, LastEditedWhen AS last_edited_when
FROM trade_order_lines
