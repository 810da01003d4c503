-- One order entity per extracted row.
SELECT CustomerID::VARCHAR AS partition_key, OrderID::VARCHAR AS row_key, OrderID AS order_id,
  CustomerID AS customer_id, SalespersonPersonID AS salesperson_person_id, PickedByPersonID AS picked_by_person_id,
  BackorderOrderID AS backorder_order_id, OrderDate AS order_date,
  CustomerPurchaseOrderNumber AS customer_purchase_order_number,
  IsUndersupplyBackordered AS is_undersupply_backordered, Comments AS comments,
  PickingCompletedWhen AS picking_completed_when, LastEditedBy AS last_edited_by, LastEditedWhen AS last_edited_when
FROM trade_orders
