-- stock_age_and_value: receipts with units beyond those shipped.
, received AS (
    SELECT receipt_id, purchase_order_id, regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS pid, receipt_date,
           received_quantity AS units,
           sum(received_quantity) OVER (PARTITION BY regexp_replace(product_id, '^\s+|\s+$', '', 'g')
                                        ORDER BY receipt_date, receipt_id ROWS UNBOUNDED PRECEDING) AS so_far
    FROM receipts_once WHERE received_quantity > 0
),
gone AS (
    SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS pid, sum(actual_qty_sold) AS n
    FROM sales_once WHERE actual_qty_sold > 0 GROUP BY 1
),
rest AS (SELECT r.*, least(units, so_far - COALESCE(g.n, 0)) AS units_left FROM received r LEFT JOIN gone g USING (pid))
SELECT r.receipt_id, r.pid AS product_id, r.receipt_date, CAST(r.units_left AS BIGINT) AS units_left,
       CAST(date_diff('day', r.receipt_date, b.hi) AS INTEGER) AS age_days,
       CAST(r.units_left * p.unit_cost AS DECIMAL(22, 2)) AS stock_value
FROM rest r CROSS JOIN bounds b
LEFT JOIN (SELECT DISTINCT purchase_order_id, unit_cost FROM fact_purchase) p USING (purchase_order_id)
WHERE r.units_left > 0
