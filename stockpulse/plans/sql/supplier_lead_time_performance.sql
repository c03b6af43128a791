-- supplier_lead_time_performance: delivery performance per supplier, judged by each order's first receipt.
,
per_order AS (
    SELECT purchase_order_id, min(receipt_date) AS first_receipt_date FROM receipts_once GROUP BY purchase_order_id
),
orders AS (
    SELECT p.supplier_id, p.order_date, p.expected_delivery_date, o.first_receipt_date
    FROM fact_purchase p LEFT JOIN per_order o ON o.purchase_order_id = p.purchase_order_id
),
per_supplier AS (
    SELECT supplier_id, count(*) AS orders,
           count(*) FILTER (WHERE first_receipt_date IS NOT NULL) AS received_orders,
           count(*) FILTER (WHERE first_receipt_date <= expected_delivery_date) AS on_time_orders,
           count(*) FILTER (WHERE first_receipt_date > expected_delivery_date) AS late_orders,
           sum(date_diff('day', expected_delivery_date, first_receipt_date))
               FILTER (WHERE first_receipt_date > expected_delivery_date) AS days_late,
           sum(date_diff('day', order_date, first_receipt_date))
               FILTER (WHERE first_receipt_date IS NOT NULL AND order_date IS NOT NULL) AS lead_days,
           count(*) FILTER (WHERE first_receipt_date IS NOT NULL AND order_date IS NOT NULL) AS timed
    FROM orders GROUP BY supplier_id
)
SELECT supplier_id, CAST(orders AS BIGINT) AS orders, CAST(received_orders AS BIGINT) AS received_orders,
       CAST(on_time_orders AS BIGINT) AS on_time_orders, CAST(late_orders AS BIGINT) AS late_orders,
       CAST(CAST(CASE WHEN late_orders = 0 OR days_late IS NULL THEN NULL
            ELSE sign(days_late) * ((200 * abs(days_late::HUGEINT) + late_orders) // (2 * late_orders)) END
            AS DECIMAL(38, 0)) / 100 AS DECIMAL(20, 2)) AS avg_days_late,
       CAST(CAST(CASE WHEN timed = 0 OR lead_days IS NULL THEN NULL
            ELSE sign(lead_days) * ((200 * abs(lead_days::HUGEINT) + timed) // (2 * timed)) END
            AS DECIMAL(38, 0)) / 100 AS DECIMAL(20, 2)) AS avg_lead_days
FROM per_supplier
