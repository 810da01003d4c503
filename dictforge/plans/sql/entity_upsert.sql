-- Order entity table after applying every extract in edit order.
SELECT partition_key, row_key, order_id, customer_id, salesperson_person_id, picked_by_person_id, backorder_order_id,
  order_date, customer_purchase_order_number, is_undersupply_backordered, comments, picking_completed_when,
  last_edited_by, last_edited_when
FROM (
  SELECT CustomerID::VARCHAR AS partition_key, OrderID::VARCHAR AS row_key, OrderID AS order_id,
    CustomerID AS customer_id, SalespersonPersonID AS salesperson_person_id, PickedByPersonID AS picked_by_person_id,
    BackorderOrderID AS backorder_order_id, OrderDate AS order_date,
    CustomerPurchaseOrderNumber AS customer_purchase_order_number,
    IsUndersupplyBackordered AS is_undersupply_backordered, Comments AS comments,
    PickingCompletedWhen AS picking_completed_when, LastEditedBy AS last_edited_by, LastEditedWhen AS last_edited_when,
    row_number() OVER (PARTITION BY CustomerID, OrderID ORDER BY LastEditedWhen DESC) AS rn
  FROM trade_orders)
WHERE rn = 1
