-- inventory_snapshot_untrimmed: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
grid_exact AS (
    SELECT g.full_date, g.date_key, p.product_id AS pid
    FROM grid_days g, (SELECT DISTINCT product_id FROM dim_product WHERE product_id IS NOT NULL) p
),
daily_exact AS (SELECT pid, d, sum(qin) AS qin, sum(qout) AS qout FROM moves_exact GROUP BY pid, d)
SELECT g.full_date AS snapshot_date, g.date_key, g.pid AS product_id,
       CAST(sum(COALESCE(m.qin, 0)) OVER w AS INTEGER) AS cumulative_received_qty,
       CAST(sum(COALESCE(m.qout, 0)) OVER w AS INTEGER) AS cumulative_sold_qty,
       CAST(sum(COALESCE(m.qin, 0) - COALESCE(m.qout, 0)) OVER w AS INTEGER) AS quantity_on_hand
FROM grid_exact g LEFT JOIN daily_exact m ON m.pid = g.pid AND m.d = g.full_date
WINDOW w AS (PARTITION BY g.pid ORDER BY g.full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
