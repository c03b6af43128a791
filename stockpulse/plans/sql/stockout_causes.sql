-- stockout_causes: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
marked AS (
    SELECT *, CASE WHEN is_out AND NOT COALESCE(lag(is_out) OVER w, FALSE) THEN 1 ELSE 0 END AS starts
    FROM stockout_flags WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY snapshot_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM marked
),
runs AS (
    SELECT product_id, run, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
           CAST(count(*) AS INTEGER) AS days
    FROM numbered WHERE is_out GROUP BY product_id, run
),
candidates AS (
    SELECT r.product_id, r.run, o.purchase_order_id, o.supplier_id, o.expected_delivery_date,
           row_number() OVER (PARTITION BY r.product_id, r.run
                              ORDER BY o.expected_delivery_date NULLS LAST, o.purchase_order_id) AS place
    FROM runs r
    JOIN fact_receipt f ON regexp_replace(f.product_id, '^\s+|\s+$', '', 'g') = r.product_id
                       AND f.receipt_date = r.end_date + 1 AND f.received_quantity > 0
    JOIN fact_purchase o ON o.purchase_order_id = f.purchase_order_id
    WHERE r.end_date < (SELECT max(full_date) FROM grid_days)
)
SELECT r.product_id, r.start_date, r.end_date, r.days, c.purchase_order_id, c.supplier_id,
       CAST((SELECT count(*) FROM numbered n
             WHERE n.product_id = r.product_id AND n.run = r.run AND n.is_out
               AND n.snapshot_date >= c.expected_delivery_date)
            + CASE WHEN c.expected_delivery_date IS NULL THEN NULL ELSE 0 END AS INTEGER) AS late_days
FROM runs r LEFT JOIN candidates c ON c.product_id = r.product_id AND c.run = r.run AND c.place = 1
