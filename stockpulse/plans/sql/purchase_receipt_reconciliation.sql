-- purchase_receipt_reconciliation: ordered versus received units per purchase order.
,
per_order AS (
    SELECT purchase_order_id, sum(COALESCE(received_quantity, 0)) AS received, count(*) AS receipts
    FROM receipts_once GROUP BY purchase_order_id
)
SELECT p.purchase_order_id, p.product_id, p.supplier_id, p.status, p.order_quantity,
       CAST(COALESCE(o.received, 0) AS BIGINT) AS received_quantity,
       CAST(COALESCE(o.receipts, 0) AS BIGINT) AS receipts,
       CASE WHEN o.receipts IS NULL THEN 'unreceived'
            WHEN o.received < p.order_quantity THEN 'partial'
            WHEN o.received = p.order_quantity THEN 'complete'
            ELSE 'over' END AS fill_state
FROM fact_purchase p LEFT JOIN per_order o ON o.purchase_order_id = p.purchase_order_id
