-- safety_stock: demand during each wait for a delivery, per product.
, waits AS (
    SELECT p.purchase_order_id, regexp_replace(p.product_id, '^\s+|\s+$', '', 'g') AS pid, p.order_date AS a, min(r.receipt_date) - 1 AS b
    FROM (SELECT DISTINCT * FROM fact_purchase) p JOIN fact_receipt r USING (purchase_order_id) GROUP BY ALL
    HAVING min(r.receipt_date) > p.order_date
),
demand AS (
    SELECT w.pid, w.purchase_order_id, COALESCE(sum(s.quantity), 0) AS d
    FROM waits w LEFT JOIN sales_once s
      ON regexp_replace(s.product_id, '^\s+|\s+$', '', 'g') = w.pid AND s.order_date BETWEEN w.a AND w.b
    WHERE w.a >= (SELECT min(order_date) FROM fact_sales) AND w.b <= (SELECT max(order_date) FROM fact_sales)
    GROUP BY ALL
),
stats AS (SELECT pid, count(*) AS waits, avg(d) AS m, CAST(quantile_disc(d, 0.95) AS BIGINT) AS q FROM demand GROUP BY pid)
SELECT pid AS product_id, waits, m AS mean_demand, q AS demand_p95, greatest(q - m, 0) AS safety_stock FROM stats
