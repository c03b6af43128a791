-- replenishment_plan: products short of both reorder point and target.
, on_hand AS (SELECT pid, sum(qin - qout) AS n FROM moves GROUP BY pid),
on_order AS (
    SELECT regexp_replace(p.product_id, '^\s+|\s+$', '', 'g') AS pid,
           sum(greatest(p.order_quantity - COALESCE((SELECT sum(r.received_quantity) FROM receipts_once r
                                                     WHERE r.purchase_order_id = p.purchase_order_id), 0), 0)) AS n
    FROM (SELECT DISTINCT * FROM fact_purchase) p
    WHERE lower(p.status) IN ('open', 'partially received') GROUP BY 1
),
levels AS (
    SELECT d.*, CAST(COALESCE(h.n, 0) AS BIGINT) AS on_hand, CAST(COALESCE(o.n, 0) AS BIGINT) AS on_order
    FROM (SELECT DISTINCT * FROM dim_product) d
    LEFT JOIN on_hand h ON h.pid = regexp_replace(d.product_id, '^\s+|\s+$', '', 'g')
    LEFT JOIN on_order o ON o.pid = regexp_replace(d.product_id, '^\s+|\s+$', '', 'g')
)
SELECT product_id, supplier_id, on_hand, on_order, target_stock_qty - on_hand - on_order AS order_qty,
       CAST((target_stock_qty - on_hand - on_order) * standard_unit_cost AS DECIMAL(22, 2)) AS order_cost
FROM levels WHERE on_hand + on_order < reorder_point_qty AND on_hand + on_order < target_stock_qty
