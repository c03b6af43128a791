-- cost_of_goods_sold: every unit is one row here; shipped unit k meets received unit k.
, received AS (
    SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS pid, purchase_order_id, receipt_date, receipt_id,
           unnest(range(received_quantity)) AS u
    FROM receipts_once WHERE received_quantity > 0
),
received_units AS (
    SELECT r.pid, row_number() OVER (PARTITION BY r.pid ORDER BY r.receipt_date, r.receipt_id, r.u) AS k, p.unit_cost
    FROM received r LEFT JOIN (SELECT DISTINCT purchase_order_id, unit_cost FROM fact_purchase) p USING (purchase_order_id)
),
shipped AS (
    SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS pid, order_date, row_id, unnest(range(actual_qty_sold)) AS u
    FROM sales_once WHERE actual_qty_sold > 0
),
shipped_units AS (
    SELECT pid, order_date, row_number() OVER (PARTITION BY pid ORDER BY order_date, row_id, u) AS k FROM shipped
),
costs AS (
    SELECT s.pid, date_trunc('month', s.order_date) AS m, count(*) AS n, count(*) - count(r.unit_cost) AS uncosted,
           sum(r.unit_cost) AS cost
    FROM shipped_units s LEFT JOIN received_units r USING (pid, k) GROUP BY ALL
),
revenues AS (
    SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS pid, date_trunc('month', order_date) AS m, sum(sales) AS revenue
    FROM sales_once GROUP BY ALL
)
SELECT pid AS product_id, CAST(m AS DATE) AS month, CAST(revenue AS DECIMAL(22, 2)) AS revenue,
       CAST(COALESCE(n, 0) AS BIGINT) AS units_shipped, CAST(COALESCE(uncosted, 0) AS BIGINT) AS uncosted_units,
       CAST(COALESCE(cost, 0) AS DECIMAL(22, 2)) AS cost
FROM revenues LEFT JOIN costs USING (pid, m)
