-- on_hand_by_product_corrected: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
rin AS (SELECT product_id, sum(COALESCE(received_quantity, 0)) AS r FROM receipts_once GROUP BY 1),
sout AS (SELECT product_id, sum(COALESCE(actual_qty_sold, 0)) AS s FROM sales_once GROUP BY 1)
SELECT p.product_id, CAST(COALESCE(rin.r, 0) - COALESCE(sout.s, 0) AS BIGINT) AS inventory_on_hand
FROM dim_product p LEFT JOIN rin ON rin.product_id = p.product_id LEFT JOIN sout ON sout.product_id = p.product_id
ORDER BY inventory_on_hand DESC, p.product_id
