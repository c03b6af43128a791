-- daily_receipts: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT receipt_date AS movement_date, regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS product_id,
       CAST(sum(received_quantity) AS BIGINT) AS qty_in
FROM receipts_once GROUP BY 1, 2
